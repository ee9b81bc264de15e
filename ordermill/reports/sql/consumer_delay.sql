WITH waits AS (
    SELECT group_name, min(commit_id) AS commit_id, arg_min(epoch_us(committed_at), commit_id) AS committed_us,
        committed_us // 1000 - epoch_us(record_time) // 1000 AS wait_ms
    FROM order_topic JOIN offset_commits USING (partition_id)
    WHERE record_offset < next_offset
    GROUP BY group_name, partition_id, record_offset, record_time
)
SELECT group_name, make_timestamp(committed_us)::DATE AS commit_date, count(DISTINCT commit_id) AS commits,
    count(*) AS records, avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM waits
GROUP BY ALL
