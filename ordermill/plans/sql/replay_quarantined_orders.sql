-- uses: topic_payloads, json_events
WITH repaired AS (
    SELECT partition_id, record_offset, timestamp_ms,
        translate(trim(order_id, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_id,
        json_type(doc, '$.customer_id') IN ('VARCHAR', 'UBIGINT') AS has_customer,
        try_cast(regexp_replace((doc -> '$.price')::VARCHAR, '^"(-?\d+(\.\d+)?)"$', '\1') AS DOUBLE) AS amount,
        list_transform(json_extract(doc, '$.items[*]'), lambda i: {
            'named': json_type(i, '$.product_id') IN ('VARCHAR', 'UBIGINT'),
            'quantity': try_cast(
                regexp_replace(json_extract(i, '$.quantity')::VARCHAR, '^"(-?\d+(\.\d+)?)"$', '\1') AS DOUBLE),
            'unit_price': try_cast(
                regexp_replace(json_extract(i, '$.unit_price')::VARCHAR, '^"(-?\d+(\.\d+)?)"$', '\1') AS DOUBLE)
        }) AS lines
    FROM json_events
    WHERE len(codes) > 0
)
SELECT partition_id, record_offset,
    coalesce(
        regexp_full_match(new_id, '[A-Z0-9-]+') AND has_customer AND amount >= 0 AND amount < 1e9
        AND timestamp_ms >= 946684800000 AND timestamp_ms < 4102444800000
        AND len(lines) > 0
        AND len(lines) = len(list_filter(lines, lambda i:
            i.named AND i.quantity = floor(i.quantity) AND i.quantity >= 1 AND i.quantity < 1e9
            AND i.unit_price >= 0 AND i.unit_price < 1e9)),
        false) AS recovered,
    if(recovered, new_id, NULL) AS order_id,
    if(recovered, amount, NULL)::VARCHAR::DECIMAL(18,2) AS price,
    if(recovered, new_id NOT IN (SELECT order_id FROM json_copies), NULL) AS is_new
FROM repaired
