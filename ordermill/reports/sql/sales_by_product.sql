-- uses: archive_lines
WITH ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far, sum(revenue) OVER () AS whole
    FROM (
        SELECT product_id, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customers,
            sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
        FROM archive_lines GROUP BY product_id)
)
SELECT product_id, order_count, customers, units, revenue,
    so_far::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
         WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked
