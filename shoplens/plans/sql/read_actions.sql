WITH p AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '_'), '_') END AS f
  FROM action_log
),
ok AS (
  SELECT f FROM p
  WHERE len(f) = 13
    AND (f[2] = 'null' OR (regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL))
    AND (f[4] = 'null' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL))
    AND (f[7] = 'null' OR (regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL))
    AND (f[8] = 'null' OR (regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS BIGINT) IS NOT NULL))
    AND (f[13] = 'null' OR (regexp_full_match(f[13], '-?[0-9]+') AND try_cast(f[13] AS BIGINT) IS NOT NULL))
)
SELECT nullif(f[1], 'null') AS date, CAST(nullif(f[2], 'null') AS BIGINT) AS user_id,
       nullif(f[3], 'null') AS session_id, CAST(nullif(f[4], 'null') AS BIGINT) AS page_id,
       nullif(f[5], 'null') AS action_time, nullif(f[6], 'null') AS search_keyword,
       CAST(nullif(f[7], 'null') AS BIGINT) AS click_category_id,
       CAST(nullif(f[8], 'null') AS BIGINT) AS click_product_id,
       nullif(f[9], 'null') AS order_category_ids, nullif(f[10], 'null') AS order_product_ids,
       nullif(f[11], 'null') AS pay_category_ids, nullif(f[12], 'null') AS pay_product_ids,
       CAST(nullif(f[13], 'null') AS BIGINT) AS city_id
FROM ok
