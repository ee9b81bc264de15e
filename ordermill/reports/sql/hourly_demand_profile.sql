-- uses: archive_orders
WITH minutes AS (
    SELECT isodow(event_time) AS iso_weekday, hour(event_time) AS hour_of_day, date_trunc('minute', event_time),
        count(*) AS order_count, sum(price) AS revenue
    FROM archive_orders GROUP BY ALL
)
SELECT iso_weekday::INT AS iso_weekday, hour_of_day::INT AS hour_of_day,
    coalesce(sum(order_count), 0)::BIGINT AS order_count, coalesce(sum(revenue), 0) AS revenue,
    coalesce(max(order_count), 0) AS peak_minute_orders
FROM (SELECT range // 24 + 1 AS iso_weekday, range % 24 AS hour_of_day FROM range(168))
LEFT JOIN minutes USING (iso_weekday, hour_of_day)
GROUP BY ALL
