, held AS (
    SELECT DISTINCT order_id, product FROM sale_lines WHERE quantity > 0
),
single AS (
    SELECT product, count(*) AS n FROM held GROUP BY product
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders, sa.n AS orders_a, sb.n AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product < b.product
JOIN single sa ON sa.product = a.product JOIN single sb ON sb.product = b.product
GROUP BY a.product, b.product, sa.n, sb.n
