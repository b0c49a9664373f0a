, sold AS (
    SELECT CAST(sum(total_amount) AS DOUBLE) AS sales, CAST(count(*) AS DOUBLE) AS orders,
           round(CAST(sum(total_amount) AS DOUBLE) / count(*), 2) AS avg_ticket, CAST(sum(subtotal) AS DOUBLE) AS net_sales,
           CAST(sum(tax_amount) AS DOUBLE) AS tax, CAST(sum(shipping_fee) AS DOUBLE) AS shipping
    FROM calendar_sale_orders
),
answered AS (
    SELECT CAST(count(*) AS DOUBLE) AS responses, round((count(*) FILTER (WHERE category = 'PROMOTER')
           - count(*) FILTER (WHERE category = 'DETRACTOR')) * 100.0 / count(*), 1)::DOUBLE AS nps
    FROM answers WHERE in_calendar
),
visited AS (
    SELECT CAST(count(DISTINCT user_key) AS DOUBLE) AS active_users, CAST(count(*) AS DOUBLE) AS sessions FROM calendar_sessions
)
SELECT metric, value FROM (UNPIVOT sold ON sales, orders, avg_ticket, net_sales, tax, shipping INTO NAME metric VALUE value)
UNION ALL SELECT metric, value FROM (UNPIVOT answered ON responses, nps INTO NAME metric VALUE value)
UNION ALL SELECT metric, value FROM (UNPIVOT visited ON active_users, sessions INTO NAME metric VALUE value)
UNION ALL SELECT 'units:' || product, CAST(sum(quantity) AS DOUBLE) FROM sale_lines GROUP BY product
