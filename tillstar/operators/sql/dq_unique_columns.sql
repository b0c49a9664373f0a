SELECT 'unique_customer_account_email' AS rule, email AS offending_key FROM customer_account
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'unique_product_sku', sku FROM product WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL SELECT 'unique_province_code', code FROM province WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT DISTINCT 'ascii_email', email FROM customer_account WHERE regexp_matches(email, '[^\x00-\x7F]')
