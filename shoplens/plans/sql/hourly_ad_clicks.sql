WITH clicks AS ({read_ad_clicks})
SELECT adid, lpad(CAST((ts_ms // 3600000) % 24 AS VARCHAR), 2, '0') AS hour, count(*) AS clicks
FROM clicks GROUP BY ALL
