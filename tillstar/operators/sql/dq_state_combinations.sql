SELECT DISTINCT rule, offending_key FROM (
    SELECT 'state_combinations' AS rule, CAST(o.order_id AS VARCHAR) AS offending_key
    FROM (SELECT DISTINCT order_id, status FROM sales_order) o
    LEFT JOIN payment p ON p.order_id = o.order_id
    LEFT JOIN shipment s ON s.order_id = o.order_id
    WHERE p.order_id IS NULL OR (o.status, p.status, coalesce(s.status, '-')) NOT IN (
        ('CREATED', 'PENDING', '-'), ('CANCELLED', 'FAILED', '-'), ('CANCELLED', 'REFUNDED', 'CANCELLED'),
        ('PAID', 'PAID', 'READY'), ('PAID', 'PAID', 'SHIPPED'), ('FULFILLED', 'PAID', 'DELIVERED'),
        ('FULFILLED', 'PAID', '-'), ('REFUNDED', 'REFUNDED', 'DELIVERED'), ('REFUNDED', 'REFUNDED', '-'))
    UNION ALL SELECT 'paid_online_ships', CAST(order_id AS VARCHAR) FROM sales_order
    WHERE channel_id = 1 AND status IN ('PAID', 'FULFILLED', 'REFUNDED')
      AND order_id NOT IN (SELECT order_id FROM shipment))
