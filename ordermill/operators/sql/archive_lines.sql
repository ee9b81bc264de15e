-- uses: archive_orders
archive_lines AS (
    SELECT *, (quantity * unit_price::DECIMAL(38,2))::DECIMAL(38,2) AS line_total
    FROM (
        SELECT order_id, customer_id, event_time, order_date,
            generate_subscripts(items, 1)::INT AS line_no, unnest(items, recursive := true)
        FROM archive_orders)
)
