, business_days AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '2015-01-01', DATE '2035-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <= 5 AND NOT ((month(d) = 1 AND day(d) = 1) OR (month(d) = 5 AND day(d) = 1)
                                 OR (month(d) = 12 AND day(d) = 25))
)
SELECT o.order_id, o.order_day,
       (SELECT b.d FROM business_days b WHERE b.d > o.order_day ORDER BY b.d LIMIT 1 OFFSET 2) AS due_date
FROM (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_day FROM sales_order) o
