SELECT strftime(d, '%Y-%m') AS month,
       coalesce(CAST(sum(total_amount) FILTER (WHERE channel_code = 'ONLINE') AS DOUBLE), 0) AS ONLINE,
       coalesce(CAST(sum(total_amount) FILTER (WHERE channel_code = 'OFFLINE') AS DOUBLE), 0) AS OFFLINE
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH) t(d)
LEFT JOIN calendar_sale_orders ON month = strftime(d, '%Y-%m')
GROUP BY d
