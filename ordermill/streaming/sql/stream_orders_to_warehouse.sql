-- uses: topic_orders
SELECT order_id, customer_id, event_time, order_date, price, item_count::BIGINT AS item_count,
    list_sum(list_transform(items, lambda i: i.quantity * i.unit_price::DECIMAL(38,2)))::DECIMAL(38,2) AS item_total
FROM topic_orders
