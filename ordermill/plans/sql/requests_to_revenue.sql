-- uses: bound_requests
WITH typed AS (
    SELECT *, list_transform(items, lambda i: {
        'named': json_type(i, '$.product_id') = 'VARCHAR',
        'quantity': try_cast(json_extract(i, '$.quantity')::VARCHAR AS DOUBLE),
        'unit_price': try_cast(json_extract(i, '$.unit_price')::VARCHAR AS DOUBLE)}) AS lines
    FROM bound_requests
),
judged AS (
    SELECT *, coalesce(
        readable AND customer_id IS NOT NULL AND price >= 0 AND price < 1e9
        AND year(received_at) BETWEEN 2000 AND 2099
        AND len(lines) > 0
        AND len(lines) = len(list_filter(lines, lambda i:
            i.named AND i.quantity = floor(i.quantity) AND i.quantity >= 1 AND i.quantity < 1e9
            AND i.unit_price >= 0 AND i.unit_price < 1e9)),
        false) AS is_order
    FROM typed
)
SELECT received_at::DATE AS order_date,
    count(*) AS requests,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND NOT is_order) AS rejected,
    count(*) FILTER (is_order) AS order_count,
    sum(if(is_order, list_sum(list_transform(lines, lambda i: i.quantity)), 0))::BIGINT AS units,
    sum(if(is_order, price, 0)::VARCHAR::DECIMAL(18,2)) AS revenue
FROM judged
GROUP BY ALL
