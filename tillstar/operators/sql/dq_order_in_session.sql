SELECT DISTINCT 'order_in_session' AS rule, CAST(o.order_id AS VARCHAR) AS offending_key
FROM sales_order o
WHERE o.channel_id = 1 AND NOT EXISTS (
    SELECT 1 FROM web_session s
    WHERE s.customer_id = o.customer_id AND s.started_at <= o.order_date
      AND (s.ended_at IS NULL OR o.order_date <= s.ended_at))
