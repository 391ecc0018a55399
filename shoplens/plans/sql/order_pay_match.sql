WITH o AS (
  SELECT session_id, action_time AS order_time, unnest(string_split(order_product_ids, ',')) AS p
  FROM user_visit_action WHERE order_product_ids IS NOT NULL AND order_product_ids <> 'null'
),
y AS (
  SELECT session_id, action_time AS pay_time, unnest(string_split(pay_product_ids, ',')) AS p
  FROM user_visit_action WHERE pay_product_ids IS NOT NULL AND pay_product_ids <> 'null'
)
SELECT o.session_id, CAST(o.p AS BIGINT) AS product_id, o.order_time, y.pay_time
FROM o JOIN y ON o.session_id = y.session_id AND CAST(o.p AS BIGINT) = CAST(y.p AS BIGINT)
WHERE regexp_full_match(o.p, '[0-9]+') AND regexp_full_match(y.p, '[0-9]+')
