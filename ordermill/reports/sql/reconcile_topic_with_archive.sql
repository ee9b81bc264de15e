-- uses: archive_orders, topic_orders
SELECT coalesce(t.order_date, a.order_date) AS order_date,
    CASE WHEN a.price IS NULL THEN 'only_topic'
         WHEN t.price IS NULL THEN 'only_archive'
         WHEN (t.customer_id, t.timestamp_ms, t.price, t.items) = (a.customer_id, a.timestamp_ms, a.price, a.items)
            THEN 'equal'
         ELSE 'different' END AS status,
    count(*) AS order_count, coalesce(sum(t.price), 0) AS topic_revenue, coalesce(sum(a.price), 0) AS archive_revenue
FROM topic_orders t FULL JOIN archive_orders a USING (order_id)
GROUP BY ALL
