WITH p AS (
  SELECT page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
  FROM user_visit_action
)
SELECT page_id AS from_page, next_page AS to_page, count(*) AS transitions
FROM p WHERE next_page IS NOT NULL GROUP BY ALL
