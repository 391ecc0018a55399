WITH clicks AS ({read_ad_clicks})
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS dt, area, city, adid, count(*) AS count
FROM clicks GROUP BY ALL
