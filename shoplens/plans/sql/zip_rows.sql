WITH l AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS position FROM product_info),
r AS (SELECT product_id AS name_order_product_id,
             row_number() OVER (ORDER BY product_name, product_id) AS position FROM product_info)
SELECT position, product_id, name_order_product_id FROM l JOIN r USING (position)
