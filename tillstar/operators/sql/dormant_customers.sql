SELECT c.customer_id, l.last_order_at,
       CASE WHEN l.last_order_at < TIMESTAMP '2025-09-30 23:59:59' - INTERVAL 120 DAY THEN 'no_recent_order'
            WHEN l.last_order_at IS NULL AND c.created_at < TIMESTAMP '2025-09-30 23:59:59' - INTERVAL 180 DAY
            THEN 'never_ordered' END AS reason
FROM customer_account c
LEFT JOIN (SELECT customer_id, max(order_date) AS last_order_at FROM sales_order GROUP BY 1) l
  ON l.customer_id = c.customer_id
WHERE l.last_order_at < TIMESTAMP '2025-09-30 23:59:59' - INTERVAL 120 DAY
   OR (l.last_order_at IS NULL AND c.created_at < TIMESTAMP '2025-09-30 23:59:59' - INTERVAL 180 DAY)
