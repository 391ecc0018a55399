WITH p AS (
  SELECT page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
  FROM user_visit_action
),
pairs AS (
  SELECT page_id AS from_page, next_page AS to_page, count(*) AS pair_count
  FROM p WHERE page_id BETWEEN 1 AND 6 AND next_page = page_id + 1 GROUP BY ALL
),
pages AS (SELECT page_id AS from_page, count(*) AS page_count FROM user_visit_action GROUP BY ALL)
SELECT from_page, to_page, pair_count, page_count, pair_count / page_count AS rate
FROM pairs JOIN pages USING (from_page)
