WITH p AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log
)
SELECT CAST(coalesce(sum(CAST(f[9] AS BIGINT)), 0) AS BIGINT) AS total_bytes, count(*) AS lines
FROM p WHERE len(f) = 9 AND regexp_full_match(f[9], '[0-9]+')
