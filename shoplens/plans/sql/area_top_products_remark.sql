WITH clicks AS (
  SELECT c.area, p.product_name, c.city_name
  FROM user_visit_action a
  JOIN product_info p ON a.click_product_id = p.product_id
  JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id > -1
),
counts AS (SELECT area, product_name, count(*) AS click_count FROM clicks GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rk FROM counts
),
city_counts AS (SELECT area, product_name, city_name, count(*) AS n FROM clicks GROUP BY ALL),
shares AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS pos,
         (n * 100) // sum(n) OVER (PARTITION BY area, product_name) AS pct,
         count(*) OVER (PARTITION BY area, product_name) AS names
  FROM city_counts
),
remarks AS (
  SELECT area, product_name,
         string_agg(city_name || ' ' || pct || '%', ', ' ORDER BY pos) FILTER (WHERE pos <= 2)
         || CASE WHEN max(names) > 2
                 THEN ', 其他 ' || (100 - sum(pct) FILTER (WHERE pos <= 2)) || '%' ELSE '' END
           AS city_remark
  FROM shares GROUP BY ALL
)
SELECT r.area, r.product_name, r.click_count, CAST(r.rk AS INTEGER) AS rank, m.city_remark
FROM ranked r JOIN remarks m USING (area, product_name) WHERE r.rk <= 3
