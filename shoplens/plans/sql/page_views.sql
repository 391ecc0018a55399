SELECT page_id, count(*) AS views FROM user_visit_action GROUP BY page_id
