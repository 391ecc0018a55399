WITH c AS (
  SELECT row_number() OVER () AS id, session_id, action_time, click_product_id AS product_id
  FROM user_visit_action WHERE click_product_id <> -1
),
m AS (
  SELECT c.product_id, s.search_keyword AS keyword,
         row_number() OVER (PARTITION BY c.id ORDER BY s.action_time DESC, s.search_keyword) AS n
  FROM c JOIN user_visit_action s ON s.session_id = c.session_id AND s.action_time <= c.action_time
  WHERE s.search_keyword <> 'null'
),
g AS (SELECT keyword, product_id, count(*) AS clicks FROM m WHERE n = 1 GROUP BY ALL)
SELECT keyword, product_id, clicks, clicks / sum(clicks) OVER (PARTITION BY keyword) AS share,
       row_number() OVER (PARTITION BY keyword ORDER BY clicks DESC, product_id) AS rank
FROM g
