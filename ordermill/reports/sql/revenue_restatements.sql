-- uses: archive_orders
SELECT order_date, stored_date, (stored_date - order_date)::INT AS days_late, added_orders, added_revenue,
    sum(added_revenue) OVER (PARTITION BY order_date ORDER BY stored_date) AS revenue_so_far,
    revenue_so_far::DOUBLE / nullif(sum(added_revenue) OVER (PARTITION BY order_date), 0)::DOUBLE AS share_of_final
FROM (
    SELECT order_date, make_timestamp(epoch_us(stored_at))::DATE AS stored_date,
        count(*) AS added_orders, sum(price) AS added_revenue
    FROM archive_orders GROUP BY ALL)
