SELECT DISTINCT rule, offending_key FROM (
    SELECT 'store_matches_channel' AS rule, CAST(order_id AS VARCHAR) AS offending_key FROM sales_order
    WHERE (channel_id = 1) <> (store_id IS NULL)
    UNION ALL SELECT 'carry_out', CAST(o.order_id AS VARCHAR) FROM sales_order o
    JOIN retail_store s ON s.store_id = o.store_id AND s.address_id = o.shipping_address_id
    WHERE o.shipping_fee <> 0 OR o.order_id IN (SELECT order_id FROM shipment)
    UNION ALL SELECT 'online_not_to_store', CAST(order_id AS VARCHAR) FROM sales_order
    WHERE channel_id = 1 AND shipping_address_id IN (SELECT address_id FROM retail_store)
    UNION ALL SELECT 'shipping_fee', CAST(o.order_id AS VARCHAR) FROM sales_order o
    LEFT JOIN postal_address a ON a.address_id = o.shipping_address_id
    WHERE NOT EXISTS (SELECT 1 FROM retail_store s WHERE s.store_id = o.store_id AND s.address_id = o.shipping_address_id)
      AND ((o.shipping_fee <> 0 AND o.shipping_fee IS DISTINCT FROM
              CASE a.province_id WHEN 1 THEN 1200.00 WHEN 2 THEN 1500.00 WHEN 3 THEN 1500.00 WHEN 4 THEN 1800.00 END)
           OR (o.shipping_fee <> 0 AND o.subtotal >= 45000.00)))
