-- uses: basket_pairs
WITH RECURSIVE holders (products, order_id, order_count) AS (
    SELECT [product_id], order_id, 0::BIGINT FROM basket_members
    UNION ALL
    SELECT list_append(products, product_id), order_id, count(*) OVER (PARTITION BY products, product_id) AS together
    FROM holders JOIN basket_members USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY together >= 10 AND together * 2000 >= (SELECT count(*) FROM archive_orders)
)
SELECT DISTINCT array_to_string(products, '|') AS product_set, len(products)::INT AS set_size, order_count,
    order_count / (SELECT count(*) FROM archive_orders) AS support
FROM holders
WHERE len(products) >= 2
