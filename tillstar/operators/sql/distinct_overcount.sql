SELECT d AS sum_daily_active_users, a AS distinct_active_users, CAST(d AS DOUBLE) / nullif(a, 0) AS overcount_ratio
FROM (SELECT (SELECT coalesce(sum(n), 0) FROM (SELECT count(DISTINCT user_key) AS n FROM calendar_sessions GROUP BY day)) AS d,
             (SELECT count(DISTINCT user_key) FROM calendar_sessions) AS a)
