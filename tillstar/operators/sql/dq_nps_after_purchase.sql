SELECT DISTINCT 'nps_after_purchase' AS rule, CAST(r.nps_id AS VARCHAR) AS offending_key
FROM nps_response r
WHERE r.customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT * FROM sales_order) o
    WHERE o.customer_id = r.customer_id AND o.channel_id = r.channel_id AND o.status IN ('FULFILLED', 'REFUNDED')
      AND CASE WHEN EXISTS (SELECT 1 FROM shipment s WHERE s.order_id = o.order_id)
               THEN EXISTS (SELECT 1 FROM shipment s WHERE s.order_id = o.order_id AND s.delivered_at IS NOT NULL
                            AND CAST(s.delivered_at AS DATE) + 7 <= CAST(r.responded_at AS DATE))
               ELSE CAST(o.order_date AS DATE) + 1 <= CAST(r.responded_at AS DATE) END)
