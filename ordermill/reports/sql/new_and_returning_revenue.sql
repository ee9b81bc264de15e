-- uses: archive_orders
WITH weekly AS (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM archive_orders)
SELECT week_start,
    CASE WHEN NOT EXISTS (FROM weekly e WHERE e.customer_id = w.customer_id AND e.week_start < w.week_start) THEN 'new'
         WHEN EXISTS (FROM weekly e WHERE e.customer_id = w.customer_id AND e.week_start = w.week_start - 7)
            THEN 'continuing'
         ELSE 'won_back' END AS customer_type,
    count(DISTINCT customer_id) AS customers, count(*) AS order_count, sum(price) AS revenue
FROM weekly w
GROUP BY 1, 2
