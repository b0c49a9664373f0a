SELECT DISTINCT rule, offending_key FROM (
    SELECT 'domain_customer_account_status' AS rule, coalesce(status, 'NULL') AS offending_key FROM customer_account
    WHERE status IS NULL OR status NOT IN ('A', 'I')
    UNION ALL SELECT 'domain_product_status', coalesce(status, 'NULL') FROM product
    WHERE status IS NULL OR status NOT IN ('A', 'I')
    UNION ALL SELECT 'domain_sales_order_status', coalesce(status, 'NULL') FROM sales_order
    WHERE status IS NULL OR status NOT IN ('CREATED', 'PAID', 'FULFILLED', 'CANCELLED', 'REFUNDED')
    UNION ALL SELECT 'domain_sales_order_currency_code', coalesce(currency_code, 'NULL') FROM sales_order
    WHERE currency_code IS NULL OR currency_code <> 'ARS'
    UNION ALL SELECT 'domain_postal_address_country_code', coalesce(country_code, 'NULL') FROM postal_address
    WHERE country_code IS NULL OR country_code <> 'AR'
    UNION ALL SELECT 'domain_payment_method', coalesce(method, 'NULL') FROM payment
    WHERE method IS NULL OR method NOT IN ('CASH', 'CARD', 'TRANSFER', 'GATEWAY')
    UNION ALL SELECT 'domain_payment_status', coalesce(status, 'NULL') FROM payment
    WHERE status IS NULL OR status NOT IN ('PENDING', 'PAID', 'FAILED', 'REFUNDED')
    UNION ALL SELECT 'domain_shipment_status', coalesce(status, 'NULL') FROM shipment
    WHERE status IS NULL OR status NOT IN ('READY', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL SELECT 'score_range', CAST(nps_id AS VARCHAR) FROM nps_response WHERE score < 0 OR score > 10
    UNION ALL SELECT 'positive_quantity', CAST(order_item_id AS VARCHAR) FROM sales_order_item WHERE quantity <= 0)
