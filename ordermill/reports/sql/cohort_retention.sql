-- uses: archive_orders
WITH dated AS (
    SELECT customer_id, order_date, price,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, order_date) AS months_since
    FROM archive_orders
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_date) FROM dated))))
            AS months_since
    FROM dated GROUP BY cohort_month
),
cells AS (
    SELECT cohort_month, months_since::INT AS months_since, cohort_size, count(DISTINCT customer_id)
        AS active_customers,
        active_customers / cohort_size AS retention, coalesce(sum(price), 0) AS revenue
    FROM grid LEFT JOIN dated USING (cohort_month, months_since)
    GROUP BY cohort_month, months_since, cohort_size
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE / cohort_size
    AS value_per_customer
FROM cells
