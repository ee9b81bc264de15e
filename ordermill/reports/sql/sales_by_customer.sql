-- uses: archive_lines
SELECT customer_id, order_count, units, products, revenue,
    row_number() OVER (ORDER BY revenue DESC, customer_id) AS revenue_rank
FROM (
    SELECT customer_id, count(*) AS order_count, sum(units)::BIGINT AS units, sum(price) AS revenue
    FROM archive_orders GROUP BY ALL)
JOIN (SELECT customer_id, count(DISTINCT product_id) AS products FROM archive_lines GROUP BY ALL) USING (customer_id)
