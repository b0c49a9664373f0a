SELECT o.order_id,
       CASE WHEN s.order_id IS NOT NULL THEN CAST(CAST(s.delivered AS DATE) + 7 AS TIMESTAMP) + INTERVAL 10 HOUR
            ELSE CAST(CAST(o.order_date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 10 HOUR END AS survey_at
FROM (SELECT DISTINCT order_id, order_date, status FROM sales_order) o
LEFT JOIN (SELECT order_id, min(delivered_at) AS delivered FROM shipment GROUP BY order_id) s ON s.order_id = o.order_id
WHERE o.status <> 'CANCELLED'
  AND o.order_id IN (SELECT order_id FROM payment WHERE paid_at IS NOT NULL)
  AND (s.order_id IS NULL OR s.delivered IS NOT NULL)
