WITH k AS (
  SELECT product_id, product_name,
         CASE WHEN regexp_full_match(split_part(product_name, '_', -1), '[0-9]+')
              THEN try_cast(split_part(product_name, '_', -1) AS BIGINT) END AS n
  FROM product_info
)
SELECT row_number() OVER (ORDER BY n DESC NULLS LAST, product_id) AS position, product_id, product_name
FROM k
