, months AS (
    SELECT strftime(d, '%Y-%m') AS month FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH) t(d)
),
channels AS (SELECT name AS channel FROM dim_channel UNION SELECT 'ALL'),
provinces AS (SELECT name AS province FROM province UNION SELECT 'ALL'),
sold AS (
    SELECT coalesce(month, 'ALL') AS month, coalesce(channel, 'ALL') AS channel, coalesce(province, 'ALL') AS province,
           count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS sales
    FROM calendar_sale_orders GROUP BY CUBE (month, channel, province)
)
SELECT channel, province, month, sales, coalesce(orders, 0) AS orders
FROM months CROSS JOIN channels CROSS JOIN provinces LEFT JOIN sold USING (channel, province, month)
