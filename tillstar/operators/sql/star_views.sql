-- Star views over the source tables, written in DuckDB SQL.
-- Each reference query below is prefixed with these common table expressions.
WITH
orders AS (
    SELECT DISTINCT * FROM sales_order
),
last_payment AS (
    SELECT order_id, arg_max(method, payment_id) AS method
    FROM payment GROUP BY order_id
),
dim_province AS (
    SELECT CAST(row_number() OVER (ORDER BY province_id) AS INTEGER) AS province_key,
           province_id, name, code
    FROM province
),
dim_channel AS (
    SELECT * FROM (VALUES (1, 1, 'ONLINE', 'Online shop'),
                          (2, 2, 'OFFLINE', 'Physical stores')) t(channel_key, channel_id, code, name)
),
dim_order_status AS (
    SELECT * FROM (VALUES (1, 'CREATED', false), (2, 'PAID', true), (3, 'FULFILLED', true),
                          (4, 'CANCELLED', false), (5, 'REFUNDED', false)) t(status_key, status, is_sale)
),
dim_payment_method AS (
    SELECT CAST(row_number() OVER (ORDER BY method) AS INTEGER) AS payment_method_key, method,
           CASE method WHEN 'CARD' THEN 'Card' WHEN 'CASH' THEN 'Cash'
                       WHEN 'TRANSFER' THEN 'Bank transfer' WHEN 'GATEWAY' THEN 'Payment gateway'
                       ELSE method END AS method_name
    FROM (SELECT DISTINCT method FROM payment)
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS INTEGER) AS product_key,
           p.product_id, p.sku, p.name, c.name AS category, f.name AS family, p.list_price
    FROM product p
    LEFT JOIN product_category c ON c.category_id = p.category_id
    LEFT JOIN product_category f ON f.category_id = c.parent_id
),
loaded_orders AS (
    SELECT o.*, ch.name AS channel, ch.code AS channel_code, pr.name AS province,
           pr.code AS province_code, st.is_sale, pm.method_name,
           strftime(o.order_date, '%Y-%m') AS month, CAST(o.order_date AS DATE) AS day,
           o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2025-10-01' AS in_calendar
    FROM orders o
    JOIN last_payment lp ON lp.order_id = o.order_id
    JOIN postal_address a ON a.address_id = o.shipping_address_id
    JOIN dim_province pr ON pr.province_id = a.province_id
    JOIN dim_channel ch ON ch.channel_id = o.channel_id
    JOIN dim_order_status st ON st.status = o.status
    JOIN dim_payment_method pm ON pm.method = lp.method
),
sale_orders AS (
    SELECT * FROM loaded_orders WHERE is_sale
),
calendar_sale_orders AS (
    SELECT * FROM sale_orders WHERE in_calendar
),
sale_lines AS (
    SELECT i.*, o.month, o.channel, o.province, dp.name AS product, dp.category
    FROM sales_order_item i
    JOIN calendar_sale_orders o ON o.order_id = i.order_id
    JOIN dim_product dp ON dp.product_id = i.product_id
),
sessions AS (
    SELECT DISTINCT * FROM web_session
),
calendar_sessions AS (
    SELECT s.*,
           CASE WHEN customer_id IS NOT NULL THEN 'C' || CAST(customer_id AS VARCHAR)
                ELSE 'S' || CAST(session_id AS VARCHAR) END AS user_key,
           CASE coalesce(source, 'unknown') WHEN 'ads' THEN 'Social ads'
                WHEN 'direct' THEN 'Direct / newsletter' WHEN 'referral' THEN 'Referral'
                WHEN 'organic' THEN 'Search (organic)' ELSE coalesce(source, 'unknown') END AS source_name,
           coalesce(device, 'unknown') AS device_name,
           strftime(started_at, '%Y-%m') AS month, CAST(started_at AS DATE) AS day
    FROM sessions s
    WHERE started_at >= TIMESTAMP '2024-01-01' AND started_at < TIMESTAMP '2025-10-01'
),
answers AS (
    SELECT r.*, ch.name AS channel,
           CASE WHEN score >= 9 THEN 'PROMOTER' WHEN score >= 7 THEN 'PASSIVE' ELSE 'DETRACTOR' END AS category,
           strftime(responded_at, '%Y-%m') AS month, CAST(responded_at AS DATE) AS day,
           responded_at >= TIMESTAMP '2024-01-01' AND responded_at < TIMESTAMP '2025-10-01' AS in_calendar
    FROM nps_response r JOIN dim_channel ch ON ch.channel_id = r.channel_id
)
