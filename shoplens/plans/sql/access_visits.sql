WITH p AS (
  SELECT line,
         CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log
),
g AS (
  SELECT string_split(line, ' ')[1] AS client, strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS t, f[7] AS url
  FROM p
  WHERE len(f) >= 7 AND f[7] <> ''
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
),
s AS (SELECT *, t - lag(t) OVER (PARTITION BY client ORDER BY t) > INTERVAL 30 MINUTE AS starts FROM g),
v AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY client ORDER BY t) AS visit FROM s
),
e AS (
  SELECT *, min(t) OVER w AS a, max(t) OVER w AS b FROM v WINDOW w AS (PARTITION BY client, visit)
)
SELECT client, a AS visit_start, b AS visit_end, count(*) AS requests,
       min(url) FILTER (WHERE t = a) AS entry_url, min(url) FILTER (WHERE t = b) AS exit_url
FROM e GROUP BY client, visit, a, b
