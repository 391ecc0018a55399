SELECT search_keyword AS keyword, count(*) AS searches FROM user_visit_action
WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY ALL
