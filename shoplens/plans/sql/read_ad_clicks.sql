WITH p AS (
  SELECT DISTINCT "partition", "offset", arrival_time, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM ad_click_stream WHERE value IS NOT NULL
)
SELECT "partition", "offset", arrival_time, CAST(f[1] AS BIGINT) AS ts_ms,
       epoch_ms(CAST(f[1] AS BIGINT)) AS event_time, f[2] AS area, f[3] AS city,
       f[4] AS userid, f[5] AS adid
FROM p
WHERE len(f) = 5 AND f[2] <> '' AND f[3] <> ''
  AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
  AND regexp_full_match(f[5], '[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
