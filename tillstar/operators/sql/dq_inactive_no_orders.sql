SELECT 'inactive_no_orders' AS rule, CAST(c.customer_id AS VARCHAR) AS offending_key
FROM customer_account c JOIN (SELECT customer_id, max(order_date) AS last FROM sales_order GROUP BY 1) l
  ON l.customer_id = c.customer_id
WHERE c.status = 'I' AND l.last > TIMESTAMP '2025-09-30 23:59:59' - INTERVAL 90 DAY
