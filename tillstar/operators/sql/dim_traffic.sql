SELECT CAST(row_number() OVER (ORDER BY source, device) AS INTEGER) AS traffic_key, source,
       CASE source WHEN 'ads' THEN 'Social ads' WHEN 'direct' THEN 'Direct / newsletter'
                   WHEN 'referral' THEN 'Referral' WHEN 'organic' THEN 'Search (organic)' ELSE source END AS source_name,
       device
FROM (SELECT DISTINCT coalesce(source, 'unknown') AS source, coalesce(device, 'unknown') AS device FROM web_session)
