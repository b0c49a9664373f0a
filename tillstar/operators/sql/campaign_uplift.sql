, campaigns(campaign, first_day, last_day) AS (
    VALUES ('hot_sale', DATE '2024-05-13', DATE '2024-05-15'), ('hot_sale', DATE '2025-05-12', DATE '2025-05-14'),
           ('cyber', DATE '2024-11-04', DATE '2024-11-06'), ('black_friday', DATE '2024-11-29', DATE '2024-12-01')
),
happened AS (
    SELECT day, CASE channel_code WHEN 'ONLINE' THEN 'online_orders' ELSE 'store_orders' END AS metric, 1.0 AS value FROM sale_orders
    UNION ALL
    SELECT day, CASE channel_code WHEN 'ONLINE' THEN 'online_sales' ELSE 'store_sales' END, total_amount FROM sale_orders
    UNION ALL
    SELECT CAST(started_at AS DATE), 'sessions', 1 FROM sessions
    UNION ALL
    SELECT CAST(started_at AS DATE), 'ad_sessions', 1 FROM sessions WHERE source = 'ads'
    UNION ALL
    SELECT CAST(created_at AS DATE), 'new_customers', 1 FROM customer_account
),
metrics AS (
    SELECT unnest(['online_orders', 'online_sales', 'store_orders', 'store_sales', 'sessions', 'ad_sessions', 'new_customers']) AS metric
),
compared AS (
    SELECT c.campaign, c.first_day, m.metric,
           (SELECT coalesce(sum(value), 0) FROM happened h
            WHERE h.metric = m.metric AND h.day BETWEEN c.first_day AND c.last_day) AS actual,
           (SELECT coalesce(sum(value), 0) FROM happened h, range(1, 5) w(weeks)
            WHERE h.metric = m.metric AND h.day + CAST(7 * weeks AS INTEGER) BETWEEN c.first_day AND c.last_day) AS before
    FROM campaigns c, metrics m
)
SELECT campaign, first_day, metric, CAST(actual AS DOUBLE) AS actual, CAST(before AS DOUBLE) / 4 AS expected,
       CASE WHEN before <> 0 THEN (CAST(actual AS DOUBLE) - CAST(before AS DOUBLE) / 4) * 100 / (CAST(before AS DOUBLE) / 4) END AS uplift_pct
FROM compared
