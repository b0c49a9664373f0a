SELECT "by", member, CAST(s AS DECIMAL(22,2)) AS sales, n AS orders,
       (CAST(s * 100 AS HUGEINT) * 2000 + CAST(t * 100 AS HUGEINT)) // (2 * CAST(t * 100 AS HUGEINT)) / 10.0 AS share_pct,
       CAST(s AS DOUBLE) / n AS avg_ticket
FROM (SELECT 'province' AS "by", province AS member, sum(total_amount) AS s, count(*) AS n,
             (SELECT sum(total_amount) FROM sale_orders) AS t FROM sale_orders GROUP BY province
      UNION ALL
      SELECT 'channel', channel, sum(total_amount), count(*), (SELECT sum(total_amount) FROM sale_orders)
      FROM sale_orders GROUP BY channel)
