, buys AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date) AS month,
           min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
    FROM calendar_sale_orders WHERE customer_id IN (SELECT customer_id FROM customer_account)
),
sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM buys GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales,
       count(DISTINCT customer_id) * 100.0::DOUBLE / cohort_size AS retention_pct
FROM buys JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
