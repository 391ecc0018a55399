SELECT 'shop' AS database, t AS table_name
FROM (VALUES ('user_visit_action'), ('action_log'), ('city_info'), ('product_info'),
             ('ad_click_stream'), ('access_log'), ('text_lines'), ('user_json')) v(t)
