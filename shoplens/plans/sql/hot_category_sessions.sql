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
  SELECT unnest(string_split(order_category_ids, ',')) AS cat, 1 AS kind FROM a
  WHERE NOT is_click AND orders_ok
  UNION ALL
  SELECT unnest(string_split(pay_category_ids, ',')) AS cat, 2 AS kind FROM a
  WHERE NOT is_click AND NOT orders_ok AND pays_ok
),
counts AS (
  SELECT cat AS category_id,
         count(*) FILTER (WHERE kind = 0) AS click_count,
         count(*) FILTER (WHERE kind = 1) AS order_count,
         count(*) FILTER (WHERE kind = 2) AS pay_count
  FROM credits GROUP BY cat
),
top AS (
  SELECT category_id FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC LIMIT 10
),
sessions AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS clicks
  FROM a WHERE is_click AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id ASC) AS rn
  FROM sessions
)
SELECT category_id, session_id, clicks, CAST(rn AS INTEGER) AS rank FROM ranked WHERE rn <= 10
