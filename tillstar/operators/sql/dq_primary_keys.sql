SELECT DISTINCT rule, offending_key FROM (
    SELECT 'pk_' || t AS rule, coalesce(CAST(k AS VARCHAR), 'NULL') AS offending_key, count(*) OVER (PARTITION BY t, k) AS n
    FROM (SELECT 'province' AS t, province_id AS k FROM province
          UNION ALL SELECT 'retail_store', store_id FROM retail_store
          UNION ALL SELECT 'product_category', category_id FROM product_category
          UNION ALL SELECT 'product', product_id FROM product
          UNION ALL SELECT 'customer_account', customer_id FROM customer_account
          UNION ALL SELECT 'postal_address', address_id FROM postal_address
          UNION ALL SELECT 'sales_order', order_id FROM sales_order
          UNION ALL SELECT 'sales_order_item', order_item_id FROM sales_order_item
          UNION ALL SELECT 'payment', payment_id FROM payment
          UNION ALL SELECT 'shipment', shipment_id FROM shipment
          UNION ALL SELECT 'web_session', session_id FROM web_session
          UNION ALL SELECT 'nps_response', nps_id FROM nps_response))
WHERE n > 1 OR offending_key = 'NULL'
