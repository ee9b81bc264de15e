-- uses: calendar_totals
SELECT order_date, revenue,
    if(row_number() OVER days >= 7, avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING), NULL)::DOUBLE
        AS average_7d,
    sum(revenue) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date) AS month_to_date,
    (revenue - lag(revenue, 7) OVER days)::DOUBLE / nullif(lag(revenue, 7) OVER days, 0)::DOUBLE AS week_change
FROM calendar_totals
WINDOW days AS (ORDER BY order_date)
