SELECT DISTINCT rule, offending_key FROM (
    SELECT 'one_payment' AS rule, CAST(k.order_id AS VARCHAR) AS offending_key
    FROM (SELECT order_id FROM sales_order UNION SELECT order_id FROM payment) k
    LEFT JOIN (SELECT order_id, count(*) AS n FROM payment GROUP BY order_id) c ON c.order_id = k.order_id
    WHERE coalesce(c.n, 0) <> 1
    UNION ALL SELECT 'max_one_shipment', CAST(order_id AS VARCHAR) FROM shipment GROUP BY order_id HAVING count(*) > 1
    UNION ALL SELECT 'payment_amount', CAST(p.payment_id AS VARCHAR) FROM payment p
    JOIN sales_order o ON o.order_id = p.order_id WHERE p.amount <> o.total_amount
    UNION ALL SELECT 'payment_fields', CAST(p.payment_id AS VARCHAR) FROM payment p
    WHERE p.order_id IN (SELECT order_id FROM sales_order)
      AND ((p.paid_at IS NOT NULL) <> (p.status IN ('PAID', 'REFUNDED'))
           OR (p.transaction_ref IS NOT NULL AND p.paid_at IS NULL)
           OR (p.paid_at IS NOT NULL AND p.method <> 'CASH' AND p.transaction_ref IS NULL))
    UNION ALL SELECT 'method_by_channel', CAST(p.payment_id AS VARCHAR) FROM payment p
    JOIN sales_order o ON o.order_id = p.order_id
    WHERE (o.channel_id = 1 AND p.method NOT IN ('CARD', 'GATEWAY'))
       OR (o.channel_id = 2 AND p.method NOT IN ('CASH', 'CARD', 'TRANSFER'))
    UNION ALL SELECT 'paid_after_order', CAST(p.payment_id AS VARCHAR) FROM payment p
    JOIN sales_order o ON o.order_id = p.order_id WHERE p.paid_at < o.order_date
    UNION ALL SELECT 'store_payment_delay', CAST(p.payment_id AS VARCHAR) FROM payment p
    JOIN sales_order o ON o.order_id = p.order_id
    WHERE o.channel_id = 2 AND date_diff('second', o.order_date, p.paid_at) > 300)
