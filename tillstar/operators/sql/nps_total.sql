SELECT CASE WHEN r > 0 THEN sign(n) * ((abs(n) * 2000 + r) // (2 * r)) / 10.0 END AS nps, r AS responses
FROM (SELECT count(*) AS r,
             count(*) FILTER (WHERE category = 'PROMOTER') - count(*) FILTER (WHERE category = 'DETRACTOR') AS n
      FROM answers WHERE in_calendar)
