SELECT component, CAST(amount AS DECIMAL(22,2)) AS amount,
       (CAST(amount * 100 AS HUGEINT) * 20000 + CAST(t * 100 AS HUGEINT)) // (2 * CAST(t * 100 AS HUGEINT)) / 100.0 AS share_pct
FROM (SELECT 'net_sales' AS component, sum(subtotal) AS amount, sum(total_amount) AS t FROM sale_orders
      UNION ALL SELECT 'tax', sum(tax_amount), sum(total_amount) FROM sale_orders
      UNION ALL SELECT 'shipping', sum(shipping_fee), sum(total_amount) FROM sale_orders)
