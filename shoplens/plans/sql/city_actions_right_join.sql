SELECT c.city_id, c.city_name, a.session_id, a.action_time, a.page_id
FROM user_visit_action a RIGHT JOIN city_info c ON a.city_id = c.city_id
