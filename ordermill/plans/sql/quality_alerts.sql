-- uses: topic_payloads, json_events
WITH broken AS (
    SELECT rule_code, count(*) AS records, count(*) / (SELECT count(*) FROM json_events) AS portion
    FROM (SELECT unnest(codes) AS rule_code FROM json_events)
    GROUP BY rule_code
)
SELECT rule_code, coalesce(records, 0) AS violating_records, coalesce(portion, 0) AS share, max_share,
    coalesce(share > max_share, false) AS breached
FROM broken FULL JOIN alert_thresholds USING (rule_code)
