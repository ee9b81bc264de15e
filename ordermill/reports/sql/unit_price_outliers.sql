-- uses: archive_lines
SELECT order_id, line_no, product_id, unit_price, median_price, if(unit_price > median_price, 'high', 'low')
    AS direction
FROM archive_lines
JOIN (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM archive_lines GROUP BY product_id HAVING count(*) >= 10) USING (product_id)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
