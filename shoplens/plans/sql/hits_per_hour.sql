WITH p AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log
),
t AS (SELECT f[4] AS t FROM p WHERE len(f) >= 4)
SELECT substr(t, 12, 2) AS hour, count(*) AS hits
FROM t
WHERE regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(t, '%d/%m/%Y:%H:%M:%S') IS NOT NULL
GROUP BY ALL
