SELECT s.session_id, CAST(strftime(s.started_at, '%Y%m%d') AS INTEGER) AS date_key,
       coalesce(c.customer_key, -1) AS customer_key, t.traffic_key,
       CASE WHEN s.customer_id IS NOT NULL THEN 'C' || CAST(s.customer_id AS VARCHAR)
            ELSE 'S' || CAST(s.session_id AS VARCHAR) END AS active_user_key,
       s.customer_id IS NOT NULL AS is_logged_in, s.started_at, s.ended_at,
       CAST(date_diff('second', s.started_at, s.ended_at) AS INTEGER) AS duration_seconds
FROM sessions s
LEFT JOIN (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key
           FROM customer_account) c ON c.customer_id = s.customer_id
JOIN (SELECT source, device, CAST(row_number() OVER (ORDER BY source, device) AS INTEGER) AS traffic_key
      FROM (SELECT DISTINCT coalesce(source, 'unknown') AS source, coalesce(device, 'unknown') AS device
            FROM web_session)) t
  ON t.source = coalesce(s.source, 'unknown') AND t.device = coalesce(s.device, 'unknown')
