-- uses: archive_orders
calendar_totals AS (
    SELECT order_date, count(order_id) AS order_count, coalesce(sum(price), 0)::DECIMAL(38,2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
        FROM archive_orders)
    LEFT JOIN archive_orders USING (order_date)
    GROUP BY order_date
)
