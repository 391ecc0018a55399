WITH clicks AS ({read_ad_clicks}),
counts AS (SELECT area, adid, count(*) AS clicks FROM clicks GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY clicks DESC, adid) AS rn FROM counts)
SELECT area, adid, clicks, CAST(rn AS INTEGER) AS rank FROM ranked WHERE rn <= 3
