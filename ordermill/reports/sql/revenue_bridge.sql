-- uses: alike_orders
SELECT date_trunc('month', make_timestamp(epoch_us(r.stored_at)))::DATE AS stored_month,
    CASE WHEN NOT is_valid THEN 'invalid'
         WHEN o.order_id IS NULL THEN 'repeated_id'
         WHEN gap_ms <= 120000 THEN 'resubmitted'
         ELSE 'clean' END AS category,
    count(*) AS records,
    sum(if(r.price >= 0 AND r.price < 1e9, r.price, 0)::VARCHAR::DECIMAL(18,2)) AS amount
FROM archive_rows r LEFT JOIN alike_orders o USING (record_id)
GROUP BY ALL
