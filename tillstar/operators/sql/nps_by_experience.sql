, parcels AS (
    SELECT * FROM shipment
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC NULLS LAST, shipment_id DESC) = 1
),
purchases AS (
    SELECT o.order_id, o.channel_id, o.customer_id, o.status, o.province, p.carrier,
           CAST(p.delivered_at AS DATE) - o.day AS delivery_days,
           CASE WHEN p.order_id IS NULL THEN o.day + 1 ELSE CAST(p.delivered_at AS DATE) + 7 END AS survey_day
    FROM loaded_orders o LEFT JOIN parcels p ON p.order_id = o.order_id
    WHERE o.status IN ('FULFILLED', 'REFUNDED')
),
matched AS (
    SELECT a.nps_id, a.category, p.*
    FROM answers a LEFT JOIN purchases p
      ON p.channel_id = a.channel_id AND p.customer_id = a.customer_id AND p.survey_day <= a.day
    QUALIFY row_number() OVER (PARTITION BY a.nps_id ORDER BY p.survey_day DESC NULLS LAST, p.order_id DESC) = 1
),
factors AS (
    SELECT 'delivery_days' AS factor, CAST(delivery_days AS VARCHAR) AS value, category FROM matched
    UNION ALL SELECT 'carrier', carrier, category FROM matched
    UNION ALL SELECT 'province', province, category FROM matched
    UNION ALL SELECT 'status', status, category FROM matched
)
SELECT factor, coalesce(value, 'none') AS value, count(*) AS responses,
       count(*) FILTER (category = 'PROMOTER') AS promoters, count(*) FILTER (category = 'DETRACTOR') AS detractors,
       (count(*) FILTER (category = 'PROMOTER') - count(*) FILTER (category = 'DETRACTOR')) * 100.0 / count(*) AS nps
FROM factors GROUP BY ALL
