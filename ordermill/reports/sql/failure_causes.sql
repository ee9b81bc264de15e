-- uses: log_events
WITH owned AS (
    SELECT *, max(if(log_level IS NULL, NULL, line_no)) OVER (PARTITION BY instance_id ORDER BY line_no) AS entry_no
    FROM log_events
),
traces AS (
    SELECT instance_id, entry_no AS line_no, coalesce(
        arg_max(line_text[12:], owned.line_no) FILTER (starts_with(line_text, 'Caused by: ')),
        arg_min(line_text, owned.line_no)) AS telling_line
    FROM owned WHERE log_level IS NULL GROUP BY instance_id, entry_no
)
SELECT kind,
    coalesce(
        if(kind = 'send_failed', regexp_replace(error, '[0-9]+', '#', 'g'), string_split(telling_line, ':')[1]),
        'unknown') AS cause,
    count(*) AS failures, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM log_events LEFT JOIN traces USING (instance_id, line_no)
WHERE log_level = 'ERROR'
GROUP BY ALL
