-- uses: archive_orders, topic_orders
SELECT customer_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) AS order_count, sum(price) AS revenue
FROM (
    SELECT customer_id, event_time, price FROM archive_orders
    UNION ALL
    SELECT customer_id, event_time, price FROM topic_orders ANTI JOIN archive_orders USING (order_id))
GROUP BY customer_id
