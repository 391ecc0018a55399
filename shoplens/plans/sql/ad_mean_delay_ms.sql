WITH clicks AS ({read_ad_clicks})
SELECT adid,
       CAST(CASE WHEN count(*) = 0 THEN NULL
                 ELSE sum(floor(epoch_us(arrival_time) / 1000) - ts_ms)::HUGEINT
                      // count(*) END AS BIGINT) AS mean_delay_ms
FROM clicks GROUP BY adid
