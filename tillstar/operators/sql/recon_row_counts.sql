SELECT 'sales_order' AS "table", (SELECT count(*) FROM sales_order) AS source_rows, (SELECT count(*) FROM loaded_orders) AS warehouse_rows
UNION ALL SELECT 'sales_order_item', (SELECT count(*) FROM sales_order_item),
    (SELECT count(*) FROM sales_order_item i JOIN loaded_orders o ON o.order_id = i.order_id JOIN product p ON p.product_id = i.product_id)
UNION ALL SELECT 'payment', (SELECT count(*) FROM payment),
    (SELECT count(*) FROM payment WHERE order_id IN (SELECT order_id FROM loaded_orders))
UNION ALL SELECT 'shipment', (SELECT count(*) FROM shipment),
    (SELECT count(*) FROM shipment WHERE order_id IN (SELECT order_id FROM loaded_orders))
UNION ALL SELECT 'web_session', (SELECT count(*) FROM web_session), (SELECT count(*) FROM sessions)
UNION ALL SELECT 'nps_response', (SELECT count(*) FROM nps_response), (SELECT count(*) FROM answers)
