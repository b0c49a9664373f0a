, monthly AS (
    SELECT month, sum(total_amount) AS sales FROM calendar_sale_orders GROUP BY month
),
visitors AS (
    SELECT month, count(DISTINCT user_key) AS users FROM calendar_sessions GROUP BY month
),
mean AS (
    SELECT CAST(sum(sales) AS DOUBLE) / count(*) AS sales FROM monthly
)
SELECT m.month, CAST(m.sales AS DOUBLE) AS sales, mean.sales AS avg_monthly_sales,
       round(CAST(m.sales AS DOUBLE) * 100 / mean.sales - 100, 1) AS sales_vs_avg_pct, coalesce(v.users, 0) AS active_users,
       (SELECT avg(users) FROM visitors) AS avg_monthly_active_users
FROM monthly m CROSS JOIN mean LEFT JOIN visitors v USING (month)
ORDER BY m.sales DESC, m.month LIMIT 1
