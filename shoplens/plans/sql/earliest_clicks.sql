WITH clicks AS ({read_ad_clicks})
SELECT CAST(row_number() OVER (ORDER BY ts_ms, "partition", "offset") AS INTEGER) AS rank,
       "partition", "offset", ts_ms, userid, adid
FROM clicks ORDER BY ts_ms, "partition", "offset" LIMIT 10
