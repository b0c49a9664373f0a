SELECT count(*) FILTER (WHERE l.lines IS NOT NULL AND abs(o.subtotal - l.lines) > 0.01) AS bad_subtotals,
       count(*) FILTER (WHERE abs(o.total_amount - (o.subtotal + o.tax_amount + o.shipping_fee)) > 0.01) AS bad_totals
FROM loaded_orders o
LEFT JOIN (SELECT i.order_id, sum(i.line_total) AS lines FROM sales_order_item i
           JOIN product p ON p.product_id = i.product_id GROUP BY i.order_id) l ON l.order_id = o.order_id
