SELECT CAST(coalesce(sum(page_id), 0) + 10 * (count(DISTINCT date) + 1) AS BIGINT) AS total
FROM user_visit_action
