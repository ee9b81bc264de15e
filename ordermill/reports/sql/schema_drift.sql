-- uses: topic_payloads, json_objects
WITH objects AS (
    SELECT partition_id, record_offset, record_time, 'event' AS key_level, doc FROM json_objects
    UNION ALL
    SELECT partition_id, record_offset, record_time, 'item', unnest(json_extract(doc, '$.items[*]')) FROM json_objects
),
members AS (
    SELECT *, unnest(json_keys(doc)) AS key_name, unnest(json_type(doc, '$.*')) AS found
    FROM objects WHERE json_type(doc) = 'OBJECT'
)
SELECT key_level, key_name,
    CASE WHEN found = 'VARCHAR' THEN 'string'
         WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(found) END AS json_type,
    count(DISTINCT (partition_id, record_offset)) AS records,
    min(record_time) AS first_time, max(record_time) AS last_time,
    if(key_level = 'event',
        key_name IN ('order_id', 'customer_id', 'items', 'price', 'timestamp'),
        key_name IN ('product_id', 'quantity', 'unit_price')) AS in_schema
FROM members
GROUP BY ALL
