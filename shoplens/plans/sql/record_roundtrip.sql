SELECT session_id, min(user_id) AS user_id,
       list({'action_time': action_time, 'page_id': page_id} ORDER BY action_time, page_id) AS actions
FROM user_visit_action GROUP BY session_id
