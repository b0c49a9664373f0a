SELECT channel, CAST(sum(subtotal) AS DECIMAL(22,2)) AS net_sales, CAST(sum(tax_amount) AS DECIMAL(22,2)) AS tax,
       CAST(sum(shipping_fee) AS DECIMAL(22,2)) AS shipping, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales,
       CAST(sum(total_amount) - sum(subtotal) - sum(tax_amount) - sum(shipping_fee) AS DECIMAL(23,2)) AS difference
FROM sale_orders GROUP BY channel
