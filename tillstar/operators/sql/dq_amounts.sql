SELECT DISTINCT rule, offending_key FROM (
    SELECT 'line_total' AS rule, CAST(order_item_id AS VARCHAR) AS offending_key FROM sales_order_item
    WHERE abs(quantity * unit_price - discount_amount - line_total) > 0.01
    UNION ALL SELECT 'list_price', CAST(i.order_item_id AS VARCHAR) FROM sales_order_item i
    JOIN product p ON p.product_id = i.product_id WHERE i.unit_price <> p.list_price
    UNION ALL SELECT 'one_line_per_product', CAST(order_id AS VARCHAR) || ':' || CAST(product_id AS VARCHAR)
    FROM sales_order_item GROUP BY order_id, product_id HAVING count(*) > 1
    UNION ALL SELECT 'order_has_items', CAST(order_id AS VARCHAR) FROM sales_order
    WHERE order_id NOT IN (SELECT order_id FROM sales_order_item)
    UNION ALL SELECT 'subtotal', CAST(o.order_id AS VARCHAR) FROM sales_order o
    LEFT JOIN (SELECT order_id, sum(line_total) AS lines FROM sales_order_item GROUP BY order_id) l ON l.order_id = o.order_id
    WHERE abs(coalesce(l.lines, 0) - o.subtotal) > 0.01
    UNION ALL SELECT 'tax', CAST(order_id AS VARCHAR) FROM sales_order
    WHERE abs(round(subtotal * 0.21, 2) - tax_amount) > 0.01
    UNION ALL SELECT 'order_total', CAST(order_id AS VARCHAR) FROM sales_order
    WHERE abs(subtotal + tax_amount + shipping_fee - total_amount) > 0.01)
