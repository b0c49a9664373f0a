, business_days AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '2015-01-01', DATE '2035-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <= 5 AND NOT ((month(d) = 1 AND day(d) = 1) OR (month(d) = 5 AND day(d) = 1)
                                 OR (month(d) = 12 AND day(d) = 25))
)
SELECT p.payment_id, p.order_id,
       CASE WHEN CAST(p.paid_at AS DATE) IN (SELECT d FROM business_days) AND hour(p.paid_at) < 13
            THEN CAST(p.paid_at AS DATE)
            ELSE (SELECT min(b.d) FROM business_days b WHERE b.d > CAST(p.paid_at AS DATE)) END AS dispatch_date
FROM payment p
WHERE p.paid_at IS NOT NULL AND p.order_id IN (SELECT order_id FROM sales_order WHERE channel_id = 1)
