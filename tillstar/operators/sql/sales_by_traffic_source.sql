, placed AS (
    SELECT o.order_id, o.month, o.total_amount,
           arg_max(CASE coalesce(s.source, 'unknown') WHEN 'ads' THEN 'Social ads'
                       WHEN 'direct' THEN 'Direct / newsletter' WHEN 'referral' THEN 'Referral'
                       WHEN 'organic' THEN 'Search (organic)' ELSE coalesce(s.source, 'unknown') END,
                   (s.started_at, s.session_id)) FILTER (s.session_id IS NOT NULL) AS source
    FROM calendar_sale_orders o
    LEFT JOIN sessions s ON s.customer_id = o.customer_id AND s.started_at <= o.order_date
                        AND (s.ended_at IS NULL OR s.ended_at >= o.order_date)
    WHERE o.channel_code = 'ONLINE'
    GROUP BY o.order_id, o.month, o.total_amount
)
SELECT month, coalesce(source, 'unattributed') AS source, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM placed GROUP BY ALL
