-- uses: archive_orders
WITH findings AS (
    SELECT make_timestamp(epoch_us(stored_at))::DATE AS stored_date, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR order_items IS NULL OR price IS NULL OR timestamp_ms IS NULL
            THEN 'null'
        WHEN NOT is_valid THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY is_valid, order_id ORDER BY stored_at, record_id) > 1 THEN 'duplicate'
        ELSE 'clean' END AS finding
    FROM archive_rows
)
SELECT stored_date, count(*) AS records,
    count(*) FILTER (finding = 'null') AS null_records,
    count(*) FILTER (finding = 'invalid') AS other_invalid,
    count(*) FILTER (finding = 'duplicate') AS duplicate_records,
    count(*) FILTER (finding = 'clean') AS clean_records,
    clean_records * 10 >= records * 9 AS passed
FROM findings
GROUP BY stored_date
