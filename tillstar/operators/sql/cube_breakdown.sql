, months AS (
    SELECT strftime(d, '%Y-%m') AS month FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH) t(d)
),
channels AS (SELECT name AS channel FROM dim_channel UNION SELECT 'ALL'),
provinces AS (SELECT name AS province FROM province UNION SELECT 'ALL'),
sold AS (
    SELECT coalesce(month, 'ALL') AS month, coalesce(channel, 'ALL') AS channel, coalesce(province, 'ALL') AS province,
           count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS sales
    FROM calendar_sale_orders GROUP BY CUBE (month, channel, province)
),
wanted AS (
    SELECT 'channel' AS "by", channel AS member, channel, 'ALL' AS province FROM channels
    UNION ALL SELECT 'province', province, 'ALL', province FROM provinces
)
SELECT m.month, w."by", w.member, coalesce(s.orders, 0) AS orders, coalesce(s.sales, 0) AS sales
FROM (SELECT month FROM months UNION SELECT 'ALL') m CROSS JOIN wanted w
LEFT JOIN sold s ON s.month = m.month AND s.channel = w.channel AND s.province = w.province
