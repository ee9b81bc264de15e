-- uses: archive_orders
WITH first_load AS (
    SELECT * FROM archive_copies
    WHERE stored_at < TIMESTAMPTZ '2024-02-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_ms, record_id) = 1
)
SELECT order_date, count(*) AS order_count, sum(price) AS revenue, rebuilt
FROM (SELECT *, false AS rebuilt FROM first_load UNION ALL SELECT *, true FROM archive_orders)
WHERE rebuilt = (order_date BETWEEN DATE '2024-02-12' AND DATE '2024-02-18')
GROUP BY ALL
