WITH p AS ({read_user_json})
SELECT avg(age) AS avg_age FROM p
