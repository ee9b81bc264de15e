-- uses: archive_lines
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, product_id) AS revenue_rank
    FROM (
        SELECT date_trunc('month', order_date)::DATE AS month_start, product_id,
            count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
        FROM archive_lines GROUP BY ALL)
)
SELECT r.month_start, r.revenue_rank, r.product_id, r.order_count, r.units, r.revenue, p.revenue_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.product_id = r.product_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.revenue_rank <= 10
