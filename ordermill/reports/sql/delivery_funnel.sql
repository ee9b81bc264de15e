-- uses: log_events, topic_payloads, json_events
SELECT request_date, count(*) AS requests,
    count(*) FILTER (created) AS accepted,
    count(*) FILTER (created AND sent) AS acknowledged,
    count(*) FILTER (created AND sent AND correlation_id IN (SELECT correlation_id FROM json_events)) AS on_topic,
    count(*) FILTER (created AND sent AND correlation_id IN (SELECT correlation_id FROM json_copies)) AS valid_on_topic
FROM (
    SELECT correlation_id, min(logged_at)::DATE AS request_date,
        bool_or(kind = 'created') AS created, bool_or(kind = 'sent') AS sent
    FROM log_events WHERE kind != 'other' GROUP BY correlation_id)
GROUP BY request_date
