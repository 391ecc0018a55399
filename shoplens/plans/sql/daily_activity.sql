SELECT date, count(*) AS actions, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions
FROM user_visit_action GROUP BY date
