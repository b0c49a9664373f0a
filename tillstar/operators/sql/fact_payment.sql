SELECT p.payment_id, p.order_id, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(strftime(p.paid_at, '%Y%m%d') AS INTEGER) AS paid_date_key, CAST(o.channel_id AS INTEGER) AS channel_key,
       m.payment_method_key, p.status, p.amount, p.paid_at, p.transaction_ref
FROM payment p JOIN loaded_orders o USING (order_id) JOIN dim_payment_method m ON m.method = p.method
