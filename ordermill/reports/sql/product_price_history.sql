-- uses: archive_lines
WITH days AS (
    SELECT product_id, order_date, first(unit_price ORDER BY lines DESC, unit_price) AS unit_price, sum(units) AS units
    FROM (SELECT product_id, order_date, unit_price, count(*) AS lines, sum(quantity) AS units
        FROM archive_lines GROUP BY ALL)
    GROUP BY product_id, order_date
),
versions AS (
    SELECT product_id, row_number() OVER by_date::INT AS version_no, order_date AS valid_from,
        lead(order_date) OVER by_date AS valid_to, unit_price
    FROM (
        SELECT * FROM days
        QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date))
    WINDOW by_date AS (PARTITION BY product_id ORDER BY order_date)
)
SELECT v.*, sum(units)::BIGINT AS units
FROM versions v
JOIN days d ON d.product_id = v.product_id AND order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL
