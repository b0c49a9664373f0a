SELECT avg(CAST(n AS DOUBLE)) AS avg_mau
FROM (SELECT month, count(DISTINCT user_key) AS n FROM calendar_sessions GROUP BY month)
