SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2) * 2000 + count(*)) // (2 * count(*)) / 10.0 END
         AS repeat_rate_pct
FROM (SELECT customer_id, count(*) AS n FROM sale_orders
      WHERE customer_id IN (SELECT customer_id FROM customer_account) GROUP BY customer_id)
