-- uses: archive_lines
SELECT order_id, customer_id, order_date, price, item_total, (price - item_total)::DECIMAL(38,2) AS difference
FROM archive_orders
JOIN (SELECT order_id, sum(line_total) AS item_total FROM archive_lines GROUP BY order_id) USING (order_id)
WHERE abs(difference) > 0.01
