SELECT month, product, CAST(round(CAST(sum(s) AS DECIMAL(38,6)), 0) AS BIGINT) AS item_sales, CAST(min(r) AS INTEGER) AS rank
FROM (SELECT l.month, l.product, CAST(l.s AS DOUBLE) AS s, r.month_rank AS r
      FROM (SELECT month, channel, province, product, category, sum(line_total) AS s
            FROM sale_lines GROUP BY month, channel, province, product, category) l
      JOIN (SELECT month, product, rank() OVER (PARTITION BY month ORDER BY sum(line_total) DESC) AS month_rank
            FROM sale_lines GROUP BY month, product) r ON r.month = l.month AND r.product = l.product)
GROUP BY month, product
ORDER BY month DESC, rank ASC, product ASC
LIMIT 6
