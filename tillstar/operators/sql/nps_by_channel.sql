SELECT channel, r AS responses, sign(n) * ((abs(n) * 2000 + r) // (2 * r)) / 10.0 AS nps
FROM (SELECT channel, count(*) AS r,
             count(*) FILTER (WHERE category = 'PROMOTER') - count(*) FILTER (WHERE category = 'DETRACTOR') AS n
      FROM answers GROUP BY channel)
