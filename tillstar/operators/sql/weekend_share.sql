SELECT CAST(w AS DECIMAL(22,2)) AS weekend_sales, CAST(t AS DECIMAL(22,2)) AS total_sales,
       CASE WHEN t <> 0 THEN (CAST(w * 100 AS HUGEINT) * 2000 + CAST(t * 100 AS HUGEINT))
                             // (2 * CAST(t * 100 AS HUGEINT)) / 10.0 END AS weekend_share_pct
FROM (SELECT sum(CASE WHEN isodow(order_date) >= 6 THEN total_amount ELSE 0 END) AS w, sum(total_amount) AS t
      FROM calendar_sale_orders)
