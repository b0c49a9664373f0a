SELECT s.month, s.sessions, o.online_orders,
       (o.online_orders * 20000 + s.sessions) // (2 * s.sessions) / 100.0 AS conversion_pct
FROM (SELECT month, count(*) AS sessions FROM calendar_sessions GROUP BY month) s
JOIN (SELECT month, count(*) AS online_orders FROM calendar_sale_orders WHERE channel_code = 'ONLINE' GROUP BY month) o
  ON o.month = s.month
