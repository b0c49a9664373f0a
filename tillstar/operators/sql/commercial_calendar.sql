SELECT d AS date,
       isodow(d) <= 5 AND NOT ((month(d) = 1 AND day(d) = 1) OR (month(d) = 5 AND day(d) = 1)
                              OR (month(d) = 12 AND day(d) = 25)) AS is_business_day,
       isodow(d) = 2 AND (day(d) BETWEEN 8 AND 14 OR day(d) BETWEEN 22 AND 28) AS newsletter_day,
       CASE WHEN d BETWEEN DATE '2024-05-13' AND DATE '2024-05-15' OR d BETWEEN DATE '2025-05-12' AND DATE '2025-05-14' THEN 'hot_sale'
            WHEN d BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' THEN 'cyber'
            WHEN d BETWEEN DATE '2024-11-29' AND DATE '2024-12-01' THEN 'black_friday' END AS campaign,
       CASE WHEN d BETWEEN DATE '2024-05-13' AND DATE '2024-05-15' OR d BETWEEN DATE '2025-05-12' AND DATE '2025-05-14' THEN 0.20
            WHEN d BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' THEN 0.15
            WHEN d BETWEEN DATE '2024-11-29' AND DATE '2024-12-01' THEN 0.15 ELSE 0.0 END AS promo_discount,
       d BETWEEN DATE '2024-05-13' AND DATE '2024-05-15' OR d BETWEEN DATE '2025-05-12' AND DATE '2025-05-14'
         OR d BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' AS free_shipping,
       CASE WHEN d BETWEEN s6 - 10 AND s6 THEN 'fathers_day'
            WHEN d BETWEEN s8 - 7 AND s8 THEN 'childrens_day'
            WHEN d BETWEEN s10 - 10 AND s10 THEN 'mothers_day' END AS gift_window
FROM (SELECT CAST(d AS DATE) AS d,
             -- the third Sunday of a month is the first Sunday after its 14th
             make_date(year(d), 6, 14) + CAST(7 - isodow(make_date(year(d), 6, 14)) % 7 AS INTEGER) AS s6,
             make_date(year(d), 8, 14) + CAST(7 - isodow(make_date(year(d), 8, 14)) % 7 AS INTEGER) AS s8,
             make_date(year(d), 10, 14) + CAST(7 - isodow(make_date(year(d), 10, 14)) % 7 AS INTEGER) AS s10
      FROM range(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 DAY) t(d))
