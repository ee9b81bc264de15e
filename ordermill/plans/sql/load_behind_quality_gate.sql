-- uses: archive_orders
WITH judged AS (
    SELECT record_id, order_id, is_valid, make_timestamp(epoch_us(stored_at))::DATE AS stored_date,
        is_valid AND row_number() OVER (PARTITION BY is_valid, order_id ORDER BY stored_at, record_id) = 1 AS is_clean
    FROM archive_rows
),
batches AS (
    SELECT stored_date, count(*) AS records, count(*) FILTER (is_clean) AS clean_records,
        if(clean_records * 10 >= records * 9, 'loaded', 'held') AS status
    FROM judged GROUP BY stored_date
),
loaded AS (
    SELECT order_id, record_id AS winner, price
    FROM archive_copies JOIN batches ON stored_date = make_timestamp(epoch_us(stored_at))::DATE AND status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_ms, record_id) = 1
)
SELECT stored_date, status, records, clean_records, count(*) FILTER (winner = record_id) AS loaded_orders,
    coalesce(sum(price) FILTER (winner = record_id), 0) AS loaded_revenue,
    count(DISTINCT order_id) FILTER (is_valid AND winner IS NULL) AS withheld_orders
FROM batches JOIN judged USING (stored_date) LEFT JOIN loaded USING (order_id)
GROUP BY ALL
