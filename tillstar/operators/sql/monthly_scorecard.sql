SELECT m.month, coalesce(o.orders, 0) AS orders, CAST(coalesce(o.sales, 0) AS DECIMAL(22,2)) AS sales,
       coalesce(CAST(o.sales AS DOUBLE) / o.orders, 0.0) AS avg_ticket,
       coalesce(s.customers, 0) AS customers, coalesce(s.anonymous_sessions, 0) AS anonymous_sessions,
       coalesce((n.p - n.d) * 100.0 / n.r, 0.0) AS nps, coalesce(t.top_product, '-') AS top_product
FROM (SELECT strftime(order_date, '%Y-%m') AS month FROM (SELECT DISTINCT * FROM sales_order) WHERE status IN ('PAID', 'FULFILLED')
      UNION SELECT strftime(responded_at, '%Y-%m') FROM nps_response) m
LEFT JOIN (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders, sum(total_amount) AS sales
           FROM (SELECT DISTINCT * FROM sales_order) WHERE status IN ('PAID', 'FULFILLED') GROUP BY 1) o ON o.month = m.month
LEFT JOIN (SELECT strftime(started_at, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers,
                  count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_sessions
           FROM web_session GROUP BY 1) s ON s.month = m.month
LEFT JOIN (SELECT strftime(responded_at, '%Y-%m') AS month, count(*) AS r,
                  count(*) FILTER (WHERE score >= 9) AS p, count(*) FILTER (WHERE score <= 6) AS d
           FROM nps_response GROUP BY 1) n ON n.month = m.month
LEFT JOIN (SELECT month, arg_min(name, (-s, name)) AS top_product FROM (
               SELECT strftime(o.order_date, '%Y-%m') AS month, p.name, sum(i.line_total) AS s
               FROM sales_order_item i
               JOIN (SELECT DISTINCT order_id, order_date FROM sales_order WHERE status IN ('PAID', 'FULFILLED')) o
                 ON o.order_id = i.order_id
               JOIN product p ON p.product_id = i.product_id GROUP BY 1, 2) GROUP BY month) t ON t.month = m.month
