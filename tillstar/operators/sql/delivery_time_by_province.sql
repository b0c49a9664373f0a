SELECT o.province,
       CASE WHEN count(sh.delivered_at - sh.shipped_at) > 0 THEN
         sign(sum(date_diff('second', sh.shipped_at, sh.delivered_at)))
         * ((abs(sum(date_diff('second', sh.shipped_at, sh.delivered_at))) * 20 + count(sh.delivered_at - sh.shipped_at) * 86400)
            // (2 * count(sh.delivered_at - sh.shipped_at) * 86400)) / 10.0 END AS avg_days,
       count(*) AS shipments
FROM shipment sh JOIN loaded_orders o ON o.order_id = sh.order_id
WHERE sh.status = 'DELIVERED' GROUP BY o.province
