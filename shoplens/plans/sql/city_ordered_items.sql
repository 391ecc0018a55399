SELECT city_id,
       CAST(coalesce(sum(CASE WHEN order_product_ids IS NOT NULL AND order_product_ids <> 'null'
                              THEN len(string_split(order_product_ids, ',')) ELSE 0 END), 0) AS BIGINT) AS ordered_items
FROM user_visit_action GROUP BY city_id
