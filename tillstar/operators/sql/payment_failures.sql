SELECT coalesce(channel, 'ALL') AS channel, coalesce(method_name, 'ALL') AS method, count(*) AS orders,
       (count(*) FILTER (WHERE status = 'CANCELLED') * 2000 + count(*)) // (2 * count(*)) / 10.0 AS cancelled_pct,
       (count(*) FILTER (WHERE failed) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS failed_payment_pct
FROM (SELECT o.*, o.order_id IN (SELECT order_id FROM payment WHERE status = 'FAILED') AS failed FROM loaded_orders o)
GROUP BY ROLLUP (channel, method_name)
