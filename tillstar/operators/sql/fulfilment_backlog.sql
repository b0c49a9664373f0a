, business_days AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '2015-01-01', DATE '2035-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <= 5 AND NOT ((month(d) = 1 AND day(d) = 1) OR (month(d) = 5 AND day(d) = 1)
                                 OR (month(d) = 12 AND day(d) = 25))
),
paid AS (
    SELECT order_id, min(paid_at) AS paid_at FROM payment GROUP BY order_id
),
due AS (
    SELECT order_id, paid_at, CASE WHEN hour(paid_at) < 13 AND CAST(paid_at AS DATE) IN (SELECT d FROM business_days)
        THEN CAST(paid_at AS DATE)
        ELSE (SELECT min(d) FROM business_days WHERE d > CAST(paid_at AS DATE)) END AS dispatch_day
    FROM paid
),
parcels AS (
    SELECT o.province, o.day AS ordered, CAST(d.paid_at AS DATE) AS paid, d.dispatch_day,
           CAST(s.shipped_at AS DATE) AS shipped, CAST(s.delivered_at AS DATE) AS delivered
    FROM shipment s JOIN loaded_orders o ON o.order_id = s.order_id LEFT JOIN due d ON d.order_id = s.order_id
    WHERE s.status <> 'CANCELLED'
),
days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 DAY) t(d)
),
states AS (
    SELECT d.day, p.*, coalesce(paid <= d.day, false) AND coalesce(shipped > d.day, true)
               AND coalesce(delivered > d.day, true) AS awaits,
           coalesce(shipped <= d.day, false) AND coalesce(delivered > d.day, true) AS moves
    FROM parcels p, days d
)
SELECT d.day, n.name AS province, count(*) FILTER (awaits) AS awaiting,
       count(*) FILTER (awaits AND dispatch_day <= s.day) AS overdue, count(*) FILTER (moves) AS in_transit,
       count(*) FILTER ((awaits OR moves) AND s.day - ordered > 7) AS late
FROM days d CROSS JOIN (SELECT DISTINCT name FROM province) n
LEFT JOIN states s ON s.day = d.day AND s.province = n.name AND (awaits OR moves)
GROUP BY d.day, n.name
