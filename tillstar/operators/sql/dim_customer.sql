SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, customer_id, email, first_name,
       last_name, first_name || ' ' || last_name AS full_name, phone, status,
       CASE status WHEN 'A' THEN 'Active' WHEN 'I' THEN 'Deactivated' ELSE 'Unknown' END AS status_name, created_at
FROM customer_account
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, 'Unknown', NULL, 'N/A', 'Unknown / anonymous', NULL
