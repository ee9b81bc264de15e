-- uses: archive_orders, topic_orders
SELECT order_id,
    coalesce(t.customer_id, a.customer_id) AS customer_id,
    coalesce(t.event_time, a.event_time) AS event_time,
    coalesce(t.price, a.price) AS price,
    coalesce(t.item_count, a.item_count) AS item_count,
    CASE WHEN a.price IS NULL THEN 'inserted'
         WHEN t.price IS NULL THEN 'untouched'
         WHEN (t.customer_id, t.event_time, t.price, t.item_count)
             = (a.customer_id, a.event_time, a.price, a.item_count)
            THEN 'unchanged'
         ELSE 'updated' END AS merge_action
FROM topic_orders t FULL JOIN archive_orders a USING (order_id)
