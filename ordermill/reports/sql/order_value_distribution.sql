-- uses: archive_orders
SELECT month_start, n AS order_count, mean_price, mean_items,
    prices[(25 * n + 99) // 100] AS p25_price, prices[(50 * n + 99) // 100] AS p50_price,
    prices[(75 * n + 99) // 100] AS p75_price, prices[(99 * n + 99) // 100] AS p99_price, prices[n] AS max_price
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS n, avg(price)::DOUBLE AS mean_price,
        avg(item_count) AS mean_items, list(price ORDER BY price) AS prices
    FROM archive_orders GROUP BY ALL)
