SELECT DISTINCT rule, offending_key FROM (
    SELECT 'fk_postal_address_province_id' AS rule, CAST(province_id AS VARCHAR) AS offending_key FROM postal_address
    WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT province_id FROM province)
    UNION ALL SELECT 'fk_retail_store_address_id', CAST(address_id AS VARCHAR) FROM retail_store
    WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM postal_address)
    UNION ALL SELECT 'fk_product_category_id', CAST(category_id AS VARCHAR) FROM product
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_category)
    UNION ALL SELECT 'fk_product_category_parent_id', CAST(parent_id AS VARCHAR) FROM product_category
    WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM product_category)
    UNION ALL SELECT 'fk_sales_order_customer_id', CAST(customer_id AS VARCHAR) FROM sales_order
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_account)
    UNION ALL SELECT 'fk_sales_order_channel_id', CAST(channel_id AS VARCHAR) FROM sales_order
    WHERE channel_id IS NOT NULL AND channel_id NOT IN (1, 2)
    UNION ALL SELECT 'fk_sales_order_store_id', CAST(store_id AS VARCHAR) FROM sales_order
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM retail_store)
    UNION ALL SELECT 'fk_sales_order_billing_address_id', CAST(billing_address_id AS VARCHAR) FROM sales_order
    WHERE billing_address_id IS NOT NULL AND billing_address_id NOT IN (SELECT address_id FROM postal_address)
    UNION ALL SELECT 'fk_sales_order_shipping_address_id', CAST(shipping_address_id AS VARCHAR) FROM sales_order
    WHERE shipping_address_id IS NOT NULL AND shipping_address_id NOT IN (SELECT address_id FROM postal_address)
    UNION ALL SELECT 'fk_sales_order_item_order_id', CAST(order_id AS VARCHAR) FROM sales_order_item
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order)
    UNION ALL SELECT 'fk_sales_order_item_product_id', CAST(product_id AS VARCHAR) FROM sales_order_item
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product)
    UNION ALL SELECT 'fk_payment_order_id', CAST(order_id AS VARCHAR) FROM payment
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order)
    UNION ALL SELECT 'fk_shipment_order_id', CAST(order_id AS VARCHAR) FROM shipment
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order)
    UNION ALL SELECT 'fk_web_session_customer_id', CAST(customer_id AS VARCHAR) FROM web_session
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_account)
    UNION ALL SELECT 'fk_nps_response_customer_id', CAST(customer_id AS VARCHAR) FROM nps_response
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_account)
    UNION ALL SELECT 'fk_nps_response_channel_id', CAST(channel_id AS VARCHAR) FROM nps_response
    WHERE channel_id IS NOT NULL AND channel_id NOT IN (1, 2))
