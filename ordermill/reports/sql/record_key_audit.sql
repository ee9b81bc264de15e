-- uses: topic_payloads, json_events
SELECT partition_id, count(*) AS records,
    count(*) FILTER (record_key IS NULL) AS null_keys,
    count(*) FILTER (record_key != encode(order_id)) AS wrong_keys,
    count(*) FILTER (record_key IS NOT NULL AND homes > 1) AS split_key_records,
    max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets,
    coalesce(max(step) - 1, 0) AS longest_gap
FROM (
    SELECT *, count(DISTINCT partition_id) OVER (PARTITION BY record_key) AS homes,
        record_offset - lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) AS step
    FROM json_events)
GROUP BY partition_id
