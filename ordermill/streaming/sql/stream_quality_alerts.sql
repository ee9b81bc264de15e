-- uses: topic_payloads, json_events
SELECT record_date, rule_code, count(*) AS violating_records, records, count(*) / records AS share, max_share
FROM (
    SELECT record_date, records, unnest(codes) AS rule_code
    FROM (SELECT codes, record_time::DATE AS record_date, count(*) OVER (PARTITION BY record_date) AS records
        FROM json_events))
JOIN alert_thresholds USING (rule_code)
GROUP BY record_date, rule_code, records, max_share
HAVING share > max_share
