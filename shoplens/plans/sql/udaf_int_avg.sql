WITH p AS ({read_user_json})
SELECT CAST(CASE WHEN count(age) = 0 THEN NULL
                 WHEN sum(age) >= 0 THEN sum(age) // count(age)
                 ELSE -((-sum(age)) // count(age)) END AS BIGINT) AS avg_age
FROM p
