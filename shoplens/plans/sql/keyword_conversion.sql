WITH s AS (
  SELECT search_keyword AS keyword, session_id, min(action_time) AS t
  FROM user_visit_action WHERE search_keyword <> 'null' GROUP BY ALL
),
j AS (
  SELECT keyword, s.session_id,
         bool_or(coalesce(click_category_id <> -1, false)) AS clicked,
         bool_or(coalesce(order_product_ids <> 'null', false)) AS ordered,
         bool_or(coalesce(pay_product_ids <> 'null', false)) AS paid
  FROM s JOIN user_visit_action a ON a.session_id = s.session_id AND a.action_time >= s.t GROUP BY ALL
)
SELECT keyword, count(*) AS sessions, count(*) FILTER (WHERE clicked) AS clicked_sessions,
       count(*) FILTER (WHERE ordered) AS ordered_sessions, count(*) FILTER (WHERE paid) AS paid_sessions,
       count(*) FILTER (WHERE ordered) / count(*) AS order_rate
FROM j GROUP BY keyword
