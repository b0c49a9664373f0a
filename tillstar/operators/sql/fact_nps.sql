SELECT a.nps_id, CAST(strftime(a.responded_at, '%Y%m%d') AS INTEGER) AS date_key,
       coalesce(c.customer_key, -1) AS customer_key, CAST(a.channel_id AS INTEGER) AS channel_key,
       a.score, a.category AS nps_category, a.comment, a.responded_at
FROM answers a
LEFT JOIN (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key
           FROM customer_account) c ON c.customer_id = a.customer_id
