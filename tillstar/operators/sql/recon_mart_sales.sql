SELECT CAST(sum(total_amount) AS DOUBLE) AS sales, count(*) AS orders,
       round(CAST(sum(total_amount) AS DOUBLE) / count(*), 2) AS avg_ticket
FROM calendar_sale_orders
