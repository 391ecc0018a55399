WITH p AS (SELECT string_split(line, '_') AS f FROM action_log)
SELECT f[1] AS date,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS user_id,
       f[3] AS session_id,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS page_id,
       f[5] AS action_time, f[6] AS search_keyword,
       CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN try_cast(f[7] AS BIGINT) END AS click_category_id,
       CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN try_cast(f[8] AS BIGINT) END AS click_product_id,
       f[9] AS order_category_ids, f[10] AS order_product_ids, f[11] AS pay_category_ids,
       f[12] AS pay_product_ids,
       CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN try_cast(f[13] AS BIGINT) END AS city_id
FROM p
