WITH clicks AS ({read_ad_clicks})
SELECT "partition", "offset", ts_ms, userid, adid,
       row_number() OVER (ORDER BY ts_ms, "partition", "offset") AS position
FROM clicks
