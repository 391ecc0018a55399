SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages
FROM user_visit_action GROUP BY session_id
