-- uses: request_payloads, json_objects
bound_requests AS (
    SELECT *,
        doc ->> '$.customer_id' AS customer_id,
        CASE WHEN json_type(doc, '$.price') != 'VARCHAR' THEN try_cast((doc -> '$.price')::VARCHAR AS DOUBLE)
             WHEN regexp_full_match(doc ->> '$.price', '-?[0-9]+(\.[0-9]+)?') THEN (doc ->> '$.price')::DOUBLE
        END AS price,
        if(json_type(doc, '$.items') = 'ARRAY', json_extract(doc, '$.items[*]'), NULL) AS items,
        doc IS NOT NULL
            AND coalesce(json_type(doc, '$.customer_id'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
            AND (coalesce(json_type(doc, '$.price'), 'NULL') = 'NULL' OR price IS NOT NULL)
            AND coalesce(json_type(doc, '$.items'), 'NULL') IN ('NULL', 'ARRAY')
            AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.items[*]')) AS readable
    FROM json_objects
)
