SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month,
       monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month, CAST(weekofyear(d) AS SMALLINT) AS week_of_year,
       CAST(day(d) AS SMALLINT) AS day, CAST(isodow(d) AS SMALLINT) AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend
FROM range(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 DAY) t(d)
