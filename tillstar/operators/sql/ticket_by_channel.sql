SELECT channel, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_ticket
FROM sale_orders GROUP BY channel
