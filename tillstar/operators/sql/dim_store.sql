SELECT CAST(row_number() OVER (ORDER BY s.store_id) AS INTEGER) AS store_key, s.store_id, s.name, a.city,
       p.name AS province_name
FROM retail_store s LEFT JOIN postal_address a ON a.address_id = s.address_id
LEFT JOIN province p ON p.province_id = a.province_id
UNION ALL
SELECT -1, NULL, 'Online (no store)', NULL, NULL
