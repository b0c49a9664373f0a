SELECT province, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales, count(*) AS orders
FROM sale_orders GROUP BY province
