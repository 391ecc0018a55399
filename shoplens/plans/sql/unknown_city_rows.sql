SELECT a.city_id FROM user_visit_action a
WHERE NOT EXISTS (SELECT 1 FROM city_info c WHERE c.city_id IS NOT DISTINCT FROM a.city_id)
