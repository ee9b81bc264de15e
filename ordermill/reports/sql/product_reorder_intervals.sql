-- uses: archive_lines
SELECT product_id, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS reorders, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days
FROM (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id, product_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, product_id, order_date FROM archive_lines))
GROUP BY product_id
