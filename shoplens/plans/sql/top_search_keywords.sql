WITH c AS (
  SELECT search_keyword AS keyword, count(*) AS searches FROM user_visit_action
  WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, keyword) AS INTEGER) AS rank, keyword, searches
FROM c ORDER BY searches DESC, keyword LIMIT 20
