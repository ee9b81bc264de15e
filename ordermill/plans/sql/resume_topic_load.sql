-- uses: topic_payloads, json_events
WITH committed AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS saved_offset
    FROM offset_commits WHERE group_name = 'warehouse-batch' GROUP BY partition_id
),
marked AS (
    SELECT *, coalesce(record_offset >= saved_offset, true) AS is_read
    FROM json_events LEFT JOIN committed USING (partition_id)
)
SELECT partition_id,
    coalesce(min(saved_offset), min(record_offset)) AS start_offset,
    count(*) FILTER (is_read) AS records_read,
    count(*) FILTER (is_read AND len(codes) = 0) AS valid_records,
    count(*) FILTER (is_read AND len(codes) > 0) AS rejected_records,
    coalesce(max(record_offset) FILTER (is_read) + 1, min(saved_offset)) AS next_offset
FROM marked
GROUP BY partition_id
