SELECT month, count(DISTINCT user_key) AS active_users,
       count(DISTINCT user_key) FILTER (WHERE customer_id IS NOT NULL) AS logged_in_customers,
       count(*) AS sessions
FROM calendar_sessions GROUP BY month
