WITH clicks AS ({read_ad_clicks})
SELECT 'area' AS dimension, area AS value, count(*) AS clicks FROM clicks GROUP BY ALL
UNION ALL
SELECT 'adid', adid, count(*) FROM clicks GROUP BY ALL
UNION ALL
SELECT 'dt', strftime(epoch_ms(ts_ms), '%Y-%m-%d'), count(*) FROM clicks GROUP BY ALL
