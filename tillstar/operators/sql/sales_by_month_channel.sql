SELECT month, channel, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM calendar_sale_orders GROUP BY month, channel
