SELECT t.product, t.units, t.item_sales, coalesce(w.months_won, 0) AS months_won
FROM (SELECT product, sum(quantity) AS units, CAST(sum(line_total) AS DECIMAL(22,2)) AS item_sales
      FROM sale_lines GROUP BY product) t
LEFT JOIN (SELECT product, count(*) AS months_won FROM (
             SELECT month, product, rank() OVER (PARTITION BY month ORDER BY sum(line_total) DESC) AS r
             FROM sale_lines GROUP BY month, product) WHERE r = 1 GROUP BY product) w ON w.product = t.product
