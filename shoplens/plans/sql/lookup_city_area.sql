SELECT a.session_id, a.action_time, a.page_id, a.city_id, coalesce(c.area, 'unknown') AS area
FROM user_visit_action a LEFT JOIN city_info c ON a.city_id = c.city_id
