SELECT DISTINCT 'shipment_timeline' AS rule, CAST(s.shipment_id AS VARCHAR) AS offending_key
FROM shipment s
LEFT JOIN (SELECT order_id, arg_max(paid_at, payment_id) AS paid_at FROM payment GROUP BY order_id) p
  ON p.order_id = s.order_id
WHERE NOT coalesce(
        (s.status IN ('READY', 'CANCELLED') AND s.shipped_at IS NULL AND s.delivered_at IS NULL)
        OR (s.status = 'SHIPPED' AND s.shipped_at IS NOT NULL AND s.delivered_at IS NULL)
        OR (s.status = 'DELIVERED' AND s.shipped_at IS NOT NULL AND s.delivered_at IS NOT NULL), false)
   OR ((s.tracking_number IS NOT NULL AND s.tracking_number <> '') <> (s.shipped_at IS NOT NULL))
   OR coalesce(s.shipped_at < p.paid_at, false)
   OR coalesce(s.delivered_at <= s.shipped_at, false)
