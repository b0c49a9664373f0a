SELECT 'orders without store' AS "case", count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM retail_store)) AS rows
FROM loaded_orders
UNION ALL SELECT 'anonymous web sessions', count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_account))
FROM sessions
UNION ALL SELECT 'anonymous NPS', count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_account))
FROM answers
