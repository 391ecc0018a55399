WITH r AS (
  SELECT user_id, session_id, action_time, string_split(order_product_ids, ',') AS ps,
         CASE WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null'
              THEN string_split(order_category_ids, ',') END AS cs
  FROM user_visit_action WHERE order_product_ids IS NOT NULL AND order_product_ids <> 'null'
),
e AS (SELECT *, unnest(range(1, len(ps) + 1)) AS i FROM r)
SELECT user_id, session_id, action_time, CAST(i AS INTEGER) AS position,
       try_cast(ps[i] AS BIGINT) AS product_id, try_cast(cs[i] AS BIGINT) AS category_id
FROM e
