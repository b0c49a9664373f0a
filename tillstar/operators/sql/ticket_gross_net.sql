SELECT channel, CAST(sum(total_amount) AS DOUBLE) / count(*) AS gross_ticket,
       CAST(sum(subtotal) AS DOUBLE) / count(*) AS net_ticket
FROM sale_orders GROUP BY channel
