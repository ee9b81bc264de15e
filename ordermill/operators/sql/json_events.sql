-- uses: json_objects
json_fields AS (
    SELECT *,
        if(json_type(doc, '$.order_id') = 'VARCHAR', doc ->> '$.order_id', NULL) AS order_id,
        if(json_type(doc, '$.correlation_id') = 'VARCHAR', doc ->> '$.correlation_id', NULL) AS correlation_id,
        if(json_type(doc, '$.customer_id') = 'VARCHAR', doc ->> '$.customer_id', NULL) AS customer_id,
        try_cast((doc -> '$.price')::VARCHAR AS DOUBLE) AS price,
        try_cast((doc -> '$.timestamp')::VARCHAR AS DOUBLE) AS stamp,
        if(json_type(doc, '$.items') = 'ARRAY', list_transform(json_extract(doc, '$.items[*]'), lambda i: {
            'keys': if(json_type(i) = 'OBJECT', json_keys(i), NULL),
            'product_id': if(json_type(i, '$.product_id') = 'VARCHAR', json_extract_string(i, '$.product_id'), NULL),
            'quantity': try_cast(json_extract(i, '$.quantity')::VARCHAR AS DOUBLE),
            'unit_price': try_cast(json_extract(i, '$.unit_price')::VARCHAR AS DOUBLE)}), NULL) AS items,
        json_keys(doc) AS keys
    FROM json_objects
),
json_faults AS (
    SELECT *, list_sort(list_distinct([
        CASE WHEN NOT list_contains(keys, 'order_id') THEN 'missing:order_id'
             WHEN order_id IS NULL THEN 'type:order_id'
             WHEN NOT regexp_full_match(order_id, '[A-Z0-9-]+') THEN 'order_id_pattern' END,
        CASE WHEN NOT list_contains(keys, 'customer_id') THEN 'missing:customer_id'
             WHEN customer_id IS NULL THEN 'type:customer_id' END,
        CASE WHEN NOT list_contains(keys, 'items') THEN 'missing:items'
             WHEN items IS NULL THEN 'type:items'
             WHEN len(items) = 0 THEN 'items_empty' END,
        CASE WHEN NOT list_contains(keys, 'price') THEN 'missing:price'
             WHEN price IS NULL THEN 'type:price'
             WHEN price < 0 THEN 'price_min' END,
        CASE WHEN NOT list_contains(keys, 'timestamp') THEN 'missing:timestamp'
             WHEN stamp IS NULL OR stamp != floor(stamp) THEN 'type:timestamp' END
    ] || coalesce(flatten(list_transform(items, lambda i: if(i.keys IS NULL, ['item_not_object'], [
        CASE WHEN NOT list_contains(i.keys, 'product_id') THEN 'item_missing:product_id'
             WHEN i.product_id IS NULL THEN 'item_type:product_id' END,
        CASE WHEN NOT list_contains(i.keys, 'quantity') THEN 'item_missing:quantity'
             WHEN i.quantity IS NULL OR i.quantity != floor(i.quantity) THEN 'item_type:quantity' END,
        CASE WHEN i.quantity < 1 THEN 'quantity_min' END,
        CASE WHEN NOT list_contains(i.keys, 'unit_price') THEN 'item_missing:unit_price'
             WHEN i.unit_price IS NULL THEN 'item_type:unit_price'
             WHEN i.unit_price < 0 THEN 'unit_price_min' END
    ]))), []))) AS faults
    FROM json_fields
),
json_events AS MATERIALIZED (
    SELECT *, if(stamp = floor(stamp), try_cast((doc -> '$.timestamp')::VARCHAR AS BIGINT), NULL) AS timestamp_ms,
        CASE
            WHEN doc IS NULL THEN ['not_object']
            WHEN len(faults) > 0 THEN faults
            WHEN price >= 1e9 OR stamp < 946684800000 OR stamp >= 4102444800000
                OR len(list_filter(items, lambda i: i.quantity >= 1e9 OR i.unit_price >= 1e9)) > 0 THEN ['out_of_range']
            ELSE []
        END AS codes
    FROM json_faults
),
json_copies AS MATERIALIZED (
    SELECT * EXCLUDE (price, items),
        epoch_ms(timestamp_ms) AS event_time,
        epoch_ms(timestamp_ms)::DATE AS order_date,
        price::VARCHAR::DECIMAL(18,2) AS price,
        len(items)::INT AS item_count,
        list_transform(items, lambda i: {
            'product_id': i.product_id,
            'quantity': i.quantity::BIGINT,
            'unit_price': i.unit_price::VARCHAR::DECIMAL(18,2)}) AS items
    FROM json_events
    WHERE len(codes) = 0
)
