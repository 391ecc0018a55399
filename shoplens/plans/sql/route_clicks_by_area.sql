WITH clicks AS ({read_ad_clicks})
SELECT "partition", "offset", area,
       CAST(CASE area WHEN 'Nordmark' THEN 0 WHEN 'Ostwald' THEN 1 ELSE 2 END AS INTEGER) AS route
FROM clicks
