SELECT 'user_visit_action' AS table_name, count(*) AS rows FROM user_visit_action
UNION ALL SELECT 'action_log', count(*) FROM action_log
UNION ALL SELECT 'city_info', count(*) FROM city_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'ad_click_stream', count(*) FROM ad_click_stream
UNION ALL SELECT 'access_log', count(*) FROM access_log
UNION ALL SELECT 'text_lines', count(*) FROM text_lines
UNION ALL SELECT 'user_json', count(*) FROM user_json
