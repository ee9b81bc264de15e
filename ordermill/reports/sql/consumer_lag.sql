WITH positions AS (
    SELECT group_name, partition_id, arg_max(next_offset, commit_id) AS next_offset,
        count(*) FILTER (next_offset < earlier) AS rewinds
    FROM (
        SELECT *, lag(next_offset) OVER (PARTITION BY group_name, partition_id ORDER BY commit_id) AS earlier
        FROM offset_commits)
    GROUP BY group_name, partition_id
),
to_read AS (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name FROM order_topic)
SELECT group_name, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS unread_records,
    make_timestamp(min(epoch_us(record_time)) FILTER (next_offset IS NULL OR record_offset >= next_offset))
        AS oldest_unread,
    coalesce(max(rewinds), 0) AS rewinds
FROM to_read LEFT JOIN positions USING (group_name, partition_id)
GROUP BY group_name, partition_id, next_offset
