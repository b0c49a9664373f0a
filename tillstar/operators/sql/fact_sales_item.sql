, order_keys AS (
    SELECT o.order_id, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key, coalesce(c.customer_key, -1) AS customer_key,
           CAST(o.channel_id AS INTEGER) AS channel_key, coalesce(st.store_key, -1) AS store_key, pr.province_key, s.status_key, o.is_sale
    FROM loaded_orders o
    JOIN dim_order_status s ON s.status = o.status
    JOIN postal_address a ON a.address_id = o.shipping_address_id
    JOIN dim_province pr ON pr.province_id = a.province_id
    LEFT JOIN (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key
               FROM customer_account) c ON c.customer_id = o.customer_id
    LEFT JOIN (SELECT store_id, CAST(row_number() OVER (ORDER BY store_id) AS INTEGER) AS store_key
               FROM retail_store) st ON st.store_id = o.store_id
)
SELECT i.order_item_id, i.order_id, k.date_key, k.customer_key, k.channel_key, k.store_key, k.province_key, p.product_key,
       k.status_key, k.is_sale, i.quantity, i.unit_price, i.discount_amount, i.line_total
FROM sales_order_item i JOIN order_keys k USING (order_id) JOIN dim_product p USING (product_id)
