WITH clicks AS (
  SELECT c.area, p.product_name
  FROM user_visit_action a
  JOIN product_info p ON a.click_product_id = p.product_id
  JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id > -1
),
counts AS (SELECT area, product_name, count(*) AS click_count FROM clicks GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rk FROM counts
)
SELECT area, product_name, click_count, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 3
