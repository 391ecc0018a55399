WITH a AS (
  SELECT *,
         click_category_id IS NOT NULL AND click_category_id <> -1 AS is_click,
         order_category_ids IS NOT NULL AND order_category_ids <> 'null' AS orders_ok,
         pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' AS pays_ok
  FROM user_visit_action
),
credits AS (
  SELECT CAST(click_category_id AS VARCHAR) AS cat, 0 AS kind FROM a WHERE is_click
  UNION ALL
  SELECT unnest(string_split(order_category_ids, ',')) AS cat, 1 AS kind FROM a WHERE orders_ok
  UNION ALL
  SELECT unnest(string_split(pay_category_ids, ',')) AS cat, 2 AS kind FROM a WHERE pays_ok
),
counts AS (
  SELECT cat AS category_id,
         count(*) FILTER (WHERE kind = 0) AS click_count,
         count(*) FILTER (WHERE kind = 1) AS order_count,
         count(*) FILTER (WHERE kind = 2) AS pay_count
  FROM credits GROUP BY cat
)
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count = 0 THEN NULL ELSE order_count / click_count END AS order_rate,
       CASE WHEN order_count = 0 THEN NULL ELSE pay_count / order_count END AS pay_rate
FROM counts
