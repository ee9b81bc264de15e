-- uses: archive_lines
basket_members AS (SELECT DISTINCT order_id, product_id FROM archive_lines),
basket_counts AS (SELECT product_id, count(*) AS baskets FROM basket_members GROUP BY product_id),
basket_pairs AS MATERIALIZED (
    SELECT p.*, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared
        FROM basket_members a
        JOIN basket_members b ON a.order_id = b.order_id AND a.product_id < b.product_id
        GROUP BY ALL) p
    JOIN basket_counts a ON a.product_id = product_a
    JOIN basket_counts b ON b.product_id = product_b
)
