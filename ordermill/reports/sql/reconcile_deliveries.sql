-- uses: log_events, topic_payloads, json_events
WITH logged AS (
    SELECT order_id, bool_or(kind = 'sent') AS sent, bool_or(kind = 'created') AS created
    FROM log_events WHERE order_id IS NOT NULL GROUP BY order_id
),
carried AS (SELECT order_id, count(*) AS records FROM json_events WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id,
    CASE WHEN sent THEN if(records IS NULL, 'lost', 'elsewhere')
         WHEN NOT sent THEN if(records IS NULL, 'never_arrived', 'arrived_unconfirmed')
         ELSE 'unlogged' END AS finding,
    coalesce(created, false) AS accepted, coalesce(records, 0) AS topic_records
FROM logged FULL JOIN carried USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM log_events JOIN json_events USING (order_id, partition_id, record_offset))
