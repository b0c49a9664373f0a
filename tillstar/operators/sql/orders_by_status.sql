SELECT status, is_sale, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount
FROM loaded_orders GROUP BY status, is_sale
