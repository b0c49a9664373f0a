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
scored AS (
    SELECT coalesce(month, 'ALL') AS month, coalesce(channel, 'ALL') AS channel, count(*) AS responses,
           (count(*) FILTER (WHERE category = 'PROMOTER') - count(*) FILTER (WHERE category = 'DETRACTOR')) * 100::DOUBLE / count(*) AS nps
    FROM answers WHERE in_calendar GROUP BY CUBE (month, channel)
),
visited AS (
    SELECT coalesce(month, 'ALL') AS month, count(DISTINCT user_key) AS active_users, count(*) AS sessions
    FROM calendar_sessions GROUP BY CUBE (month)
)
SELECT m.month, c.channel, p.province, coalesce(s.orders, 0) AS orders, s.sales, s.sales / s.orders AS avg_ticket,
       coalesce(a.responses, 0) AS responses, a.nps, coalesce(v.active_users, 0) AS active_users, coalesce(v.sessions, 0) AS sessions
FROM (SELECT month FROM months UNION SELECT 'ALL') m CROSS JOIN channels c CROSS JOIN provinces p
LEFT JOIN sold s ON s.month = m.month AND s.channel = c.channel AND s.province = p.province
LEFT JOIN scored a ON a.month = m.month AND a.channel = c.channel
LEFT JOIN visited v ON v.month = m.month
