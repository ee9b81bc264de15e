-- uses: archive_orders
SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS order_count,
    count(DISTINCT customer_id) AS customers, sum(units)::BIGINT AS units, sum(price) AS revenue
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM archive_orders)
GROUP BY ALL
