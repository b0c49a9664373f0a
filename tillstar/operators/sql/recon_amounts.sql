SELECT CAST(coalesce((SELECT sum(total_amount) FROM sales_order), 0)
            - coalesce((SELECT sum(total_amount) FROM loaded_orders), 0) AS DECIMAL(23,2)) AS order_diff,
       CAST(coalesce((SELECT sum(line_total) FROM sales_order_item), 0)
            - coalesce((SELECT sum(i.line_total) FROM sales_order_item i
                        JOIN loaded_orders o ON o.order_id = i.order_id
                        JOIN product p ON p.product_id = i.product_id), 0) AS DECIMAL(23,2)) AS item_diff
