SELECT order_id,
       CASE WHEN failed <= t THEN 'CANCELLED' WHEN NOT coalesce(paid <= t, false) THEN 'CREATED'
            WHEN cancelled <= t THEN 'CANCELLED' WHEN refunded <= t THEN 'REFUNDED'
            WHEN NOT has_ship OR delivered <= t THEN 'FULFILLED' ELSE 'PAID' END AS order_status,
       CASE WHEN failed <= t THEN 'FAILED' WHEN NOT coalesce(paid <= t, false) THEN 'PENDING'
            WHEN cancelled <= t THEN 'REFUNDED' WHEN refunded <= t THEN 'REFUNDED'
            WHEN NOT has_ship OR delivered <= t THEN 'PAID' ELSE 'PAID' END AS payment_status,
       CASE WHEN has_ship AND paid <= t THEN
            CASE WHEN cancelled <= t THEN 'CANCELLED' WHEN delivered <= t THEN 'DELIVERED'
                 WHEN shipped <= t THEN 'SHIPPED' ELSE 'READY' END END AS shipment_status
FROM (SELECT o.order_id, TIMESTAMP '2025-06-30 23:59:59' AS t, p.paid, s.shipped, s.delivered,
             s.order_id IS NOT NULL AS has_ship,
             CASE WHEN o.status = 'CANCELLED' AND p.paid IS NULL THEN o.order_date + INTERVAL 72 HOUR END AS failed,
             CASE WHEN o.status = 'CANCELLED' AND p.paid IS NOT NULL THEN o.order_date + INTERVAL 72 HOUR END AS cancelled,
             CASE WHEN o.status = 'REFUNDED' THEN
                  CASE WHEN s.order_id IS NOT NULL THEN s.delivered + INTERVAL 10 DAY ELSE p.paid + INTERVAL 10 DAY END
             END AS refunded
      FROM (SELECT DISTINCT order_id, order_date, status FROM sales_order) o
      LEFT JOIN (SELECT order_id, max(paid_at) AS paid FROM payment GROUP BY order_id) p ON p.order_id = o.order_id
      LEFT JOIN (SELECT order_id, max(shipped_at) AS shipped, max(delivered_at) AS delivered FROM shipment GROUP BY order_id) s
        ON s.order_id = o.order_id
      WHERE o.order_date <= TIMESTAMP '2025-06-30 23:59:59')
