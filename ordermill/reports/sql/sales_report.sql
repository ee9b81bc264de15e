-- uses: archive_lines
SELECT year(order_date)::INT AS calendar_year, month(order_date)::INT AS calendar_month,
    isodow(order_date) > 5 AS is_weekend, customer_since, product_since,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
FROM (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS customer_since,
        date_trunc('month', min(order_date) OVER (PARTITION BY product_id))::DATE AS product_since
    FROM archive_lines)
GROUP BY ALL
