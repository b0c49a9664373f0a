, scored AS (
    SELECT month, channel, count(*) AS responses, round((count(*) FILTER (WHERE category = 'PROMOTER')
           - count(*) FILTER (WHERE category = 'DETRACTOR')) * 100.0 / count(*), 1)::DOUBLE AS nps
    FROM answers WHERE in_calendar GROUP BY month, channel
),
delivered AS (
    SELECT strftime(s.delivered_at, '%Y-%m') AS month, o.channel,
           round(sum(epoch(s.delivered_at) - epoch(s.shipped_at))::DECIMAL(18, 0) / (86400 * count(*)), 1)::DOUBLE AS avg_delivery_days
    FROM shipment s JOIN loaded_orders o USING (order_id)
    WHERE s.status = 'DELIVERED' AND s.shipped_at IS NOT NULL AND s.delivered_at IS NOT NULL
    GROUP BY ALL
)
SELECT month, channel, responses, nps, avg_delivery_days FROM scored LEFT JOIN delivered USING (month, channel)
