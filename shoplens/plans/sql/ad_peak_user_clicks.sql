WITH clicks AS ({read_ad_clicks}),
per_user AS (
  SELECT adid, CAST(epoch_ms(ts_ms) AS DATE) AS dt, userid, count(*) AS n FROM clicks GROUP BY ALL
),
per_day AS (SELECT adid, dt, greatest(max(n), 0) AS m FROM per_user GROUP BY ALL)
SELECT adid, CAST(sum(m) AS BIGINT) AS peak_sum FROM per_day GROUP BY adid
