SELECT channel,
       ((count(*) FILTER (WHERE status = 'CANCELLED')) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS cancelled_pct,
       ((count(*) FILTER (WHERE status = 'REFUNDED')) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS refunded_pct
FROM loaded_orders GROUP BY channel
