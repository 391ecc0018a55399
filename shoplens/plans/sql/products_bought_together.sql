WITH b AS (
  SELECT row_number() OVER () AS id, string_split(order_product_ids, ',') AS pieces
  FROM user_visit_action WHERE order_product_ids <> 'null'
),
i AS (
  SELECT DISTINCT id, try_cast(piece AS BIGINT) AS product FROM (SELECT id, unnest(pieces) AS piece FROM b)
  WHERE regexp_full_match(piece, '[0-9]+') AND try_cast(piece AS BIGINT) IS NOT NULL
),
n AS (SELECT product, count(*) AS n FROM i GROUP BY product),
p AS (
  SELECT x.product AS a, y.product AS b, count(*) AS baskets
  FROM i x JOIN i y ON x.id = y.id AND x.product < y.product GROUP BY ALL
)
SELECT a AS product_a, p.b AS product_b, baskets, baskets / na.n AS confidence_ab, baskets / nb.n AS confidence_ba,
       baskets / na.n / (nb.n / (SELECT count(*) FROM b)) AS lift
FROM p JOIN n na ON na.product = a JOIN n nb ON nb.product = p.b
