SELECT o.order_id, CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) AS subtotal,
       CAST(round(coalesce(l.s, 0) * 0.21, 2) AS DECIMAL(22,2)) AS tax,
       CAST(CASE WHEN o.channel_id = 2 OR st.store_id IS NOT NULL OR coalesce(l.s, 0) >= 45000.00
                      OR CAST(o.order_date AS DATE) BETWEEN DATE '2024-05-13' AND DATE '2024-05-15'
                      OR CAST(o.order_date AS DATE) BETWEEN DATE '2025-05-12' AND DATE '2025-05-14'
                      OR CAST(o.order_date AS DATE) BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' THEN 0
                 ELSE CASE a.province_id WHEN 1 THEN 1200.00 WHEN 2 THEN 1500.00 WHEN 3 THEN 1500.00
                                         WHEN 4 THEN 1800.00 END END AS DECIMAL(12,2)) AS shipping_fee,
       CAST(CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) + CAST(round(coalesce(l.s, 0) * 0.21, 2) AS DECIMAL(22,2))
            + CAST(CASE WHEN o.channel_id = 2 OR st.store_id IS NOT NULL OR coalesce(l.s, 0) >= 45000.00
                      OR CAST(o.order_date AS DATE) BETWEEN DATE '2024-05-13' AND DATE '2024-05-15'
                      OR CAST(o.order_date AS DATE) BETWEEN DATE '2025-05-12' AND DATE '2025-05-14'
                      OR CAST(o.order_date AS DATE) BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' THEN 0
                 ELSE CASE a.province_id WHEN 1 THEN 1200.00 WHEN 2 THEN 1500.00 WHEN 3 THEN 1500.00
                                         WHEN 4 THEN 1800.00 END END AS DECIMAL(12,2)) AS DECIMAL(23,2)) AS total_amount
FROM (SELECT DISTINCT * FROM sales_order) o
LEFT JOIN (SELECT order_id, sum(line_total) AS s FROM sales_order_item GROUP BY order_id) l ON l.order_id = o.order_id
LEFT JOIN retail_store st ON st.store_id = o.store_id AND st.address_id = o.shipping_address_id
LEFT JOIN postal_address a ON a.address_id = o.shipping_address_id
