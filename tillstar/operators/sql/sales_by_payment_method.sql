SELECT method_name AS method, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM sale_orders GROUP BY method_name
