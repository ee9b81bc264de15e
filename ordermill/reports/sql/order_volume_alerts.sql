-- uses: calendar_totals
SELECT d.order_date, d.order_count, if(count(e.order_count) = 4, median(e.order_count), NULL) AS baseline,
    CASE WHEN baseline IS NULL THEN 'no_baseline'
         WHEN d.order_count > 2 * baseline THEN 'spike'
         WHEN d.order_count < baseline / 2 THEN 'drop'
         ELSE 'normal' END AS status
FROM calendar_totals d LEFT JOIN calendar_totals e ON d.order_date - e.order_date IN (7, 14, 21, 28)
GROUP BY d.order_date, d.order_count
