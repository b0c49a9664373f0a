SELECT o.month, s.name AS store, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS sales,
       CAST(sum(o.total_amount) AS DOUBLE) / count(*) AS avg_ticket
FROM calendar_sale_orders o JOIN retail_store s ON s.store_id = o.store_id
GROUP BY o.month, s.name
