SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales, count(*) AS orders,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0) AS avg_ticket
FROM sale_orders
