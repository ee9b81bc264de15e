archive_rows AS (
    SELECT *, coalesce(
        regexp_full_match(order_id, '[A-Z0-9-]+')
        AND customer_id IS NOT NULL
        AND price >= 0 AND price < 1e9
        AND timestamp_ms >= 946684800000 AND timestamp_ms < 4102444800000
        AND len(order_items) > 0
        AND len(order_items) = len(list_filter(order_items, lambda i:
            i.product_id IS NOT NULL
            AND i.quantity >= 1 AND i.quantity < 1000000000
            AND i.unit_price >= 0 AND i.unit_price < 1e9)),
        false) AS is_valid
    FROM order_archive
),
archive_copies AS (
    SELECT record_id, stored_at, order_id, correlation_id, customer_id, timestamp_ms,
        epoch_ms(timestamp_ms) AS event_time,
        epoch_ms(timestamp_ms)::DATE AS order_date,
        price::VARCHAR::DECIMAL(18,2) AS price,
        list_transform(order_items, lambda i: {
            'product_id': i.product_id,
            'quantity': i.quantity,
            'unit_price': i.unit_price::VARCHAR::DECIMAL(18,2)}) AS items,
        len(order_items)::INT AS item_count,
        list_sum(list_transform(order_items, lambda i: i.quantity))::BIGINT AS units
    FROM archive_rows
    WHERE is_valid
),
archive_orders AS MATERIALIZED (
    SELECT * FROM archive_copies
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_ms, record_id) = 1
)
