-- uses: archive_lines
WITH days AS (
    SELECT product_id, first(unit_price ORDER BY lines DESC, unit_price) AS price, sum(units) AS units
    FROM (
        SELECT product_id, order_date, unit_price, count(*) AS lines, sum(quantity) AS units
        FROM archive_lines WHERE unit_price > 0 GROUP BY ALL)
    GROUP BY product_id, order_date
)
SELECT product_id, count(*) AS selling_days, count(DISTINCT price) AS price_levels,
    round(regr_slope(ln(units), ln(price)), 6) AS elasticity,
    round(regr_intercept(ln(units), ln(price)), 6) AS intercept
FROM days
GROUP BY product_id
HAVING selling_days >= 10 AND price_levels >= 2
