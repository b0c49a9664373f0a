SELECT coalesce(device_name, 'ALL') AS device, count(*) AS sessions,
       (count(*) * 2000 + t) // (2 * t) / 10.0 AS share_pct,
       (count(*) FILTER (WHERE customer_id IS NULL) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS anonymous_pct
FROM (SELECT *, count(*) OVER () AS t FROM calendar_sessions)
GROUP BY ROLLUP (device_name), t
