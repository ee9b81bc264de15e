-- uses: basket_pairs
SELECT product_a, product_b, shared AS pair_orders, shared / baskets_a AS confidence_ab,
    shared / baskets_b AS confidence_ba,
    shared * (SELECT count(*) FROM archive_orders) / (baskets_a * baskets_b) AS lift
FROM basket_pairs
WHERE shared >= 3
