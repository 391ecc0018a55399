WITH d AS (SELECT DISTINCT user_id, CAST(action_time[1:10] AS DATE) AS day FROM user_visit_action),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
c AS (SELECT first_day, count(*) AS users FROM f GROUP BY first_day),
g AS (
  SELECT first_day, users, CAST(unnest(range(0, date_diff('day', first_day, (SELECT max(day) FROM d)) + 1)) AS INTEGER) AS days_later
  FROM c
),
r AS (
  SELECT first_day, date_diff('day', first_day, day) AS days_later, count(*) AS returned
  FROM d JOIN f USING (user_id) GROUP BY ALL
)
SELECT strftime(g.first_day, '%Y-%m-%d') AS first_day, g.days_later, users, coalesce(returned, 0) AS returned,
       coalesce(returned, 0) / users AS rate
FROM g LEFT JOIN r ON r.first_day = g.first_day AND r.days_later = g.days_later
