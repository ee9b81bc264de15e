-- uses: basket_pairs
WITH RECURSIVE strong AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM basket_pairs WHERE shared >= 3 AND shared * 20 >= baskets_a + baskets_b - shared
),
reach (product_id, reached) AS (
    SELECT product_id, product_id FROM basket_counts
    UNION
    SELECT strong.product_id, reached FROM strong JOIN reach ON strong.other = reach.product_id
    WHERE reached < strong.product_id
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM strong WHERE strong.product_id = g.product_id) AS links
FROM (SELECT product_id, min(reached) AS group_id FROM reach GROUP BY product_id) g
