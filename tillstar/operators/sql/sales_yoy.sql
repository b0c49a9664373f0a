SELECT channel, sales_current, sales_prior,
       CASE WHEN sales_prior <> 0 THEN
         sign(c - p) * ((abs(c - p) * 2000 + p) // (2 * p)) / 10.0 END AS growth_pct
FROM (SELECT channel, CAST(cur AS DECIMAL(22,2)) AS sales_current, CAST(pri AS DECIMAL(22,2)) AS sales_prior,
             CAST(cur * 100 AS HUGEINT) AS c, CAST(pri * 100 AS HUGEINT) AS p
      FROM (SELECT coalesce(channel, 'ALL') AS channel,
                   coalesce(sum(total_amount) FILTER (WHERE year(order_date) = 2025), 0) AS cur,
                   coalesce(sum(total_amount) FILTER (WHERE year(order_date) = 2024), 0) AS pri
            FROM sale_orders WHERE month(order_date) <= 9 AND year(order_date) IN (2024, 2025)
            GROUP BY ROLLUP (channel)
            UNION ALL SELECT 'ALL', 0, 0 WHERE NOT EXISTS (
                SELECT 1 FROM sale_orders WHERE month(order_date) <= 9 AND year(order_date) IN (2024, 2025))))
