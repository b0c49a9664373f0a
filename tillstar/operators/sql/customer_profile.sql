, account AS (
    SELECT customer_id, CASE WHEN trim(email, ' ') = '' THEN customer_id
                             ELSE min(customer_id) OVER (PARTITION BY lower(trim(email, ' '))) END AS person
    FROM customer_account
),
bought AS (
    SELECT person, count(*) AS orders, sum(total_amount) AS sales, min(order_date) AS first_order_at,
           max(order_date) AS last_order_at
    FROM sale_orders JOIN account USING (customer_id) GROUP BY person
),
visited AS (
    SELECT person, count(*) AS sessions, max(started_at) AS last_session_at
    FROM sessions JOIN account USING (customer_id) GROUP BY person
),
answered AS (
    SELECT person, count(*) AS responses, arg_max(score, (responded_at, nps_id)) AS last_score
    FROM answers JOIN account USING (customer_id) GROUP BY person
),
people AS (
    SELECT person, count(*) AS accounts FROM account GROUP BY person
)
SELECT p.person AS customer_id, p.accounts, coalesce(b.orders, 0) AS orders,
       CAST(coalesce(b.sales, 0) AS DECIMAL(22,2)) AS sales, b.first_order_at, b.last_order_at,
       coalesce(v.sessions, 0) AS sessions, v.last_session_at, coalesce(a.responses, 0) AS responses, a.last_score
FROM people p LEFT JOIN bought b USING (person) LEFT JOIN visited v USING (person) LEFT JOIN answered a USING (person)
