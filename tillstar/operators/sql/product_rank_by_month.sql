SELECT month, product, item_sales, CAST(rank() OVER (PARTITION BY month ORDER BY item_sales DESC) AS INTEGER) AS rank
FROM (SELECT month, product, CAST(sum(line_total) AS DECIMAL(22,2)) AS item_sales FROM sale_lines GROUP BY month, product)
