SELECT user_id, count(*) AS actions,
       count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> -1) AS clicks,
       CAST(coalesce(sum(CASE WHEN order_product_ids IS NOT NULL AND order_product_ids <> 'null'
                              THEN len(string_split(order_product_ids, ',')) ELSE 0 END), 0) AS BIGINT) AS ordered_items,
       CAST(coalesce(sum(CASE WHEN pay_product_ids IS NOT NULL AND pay_product_ids <> 'null'
                              THEN len(string_split(pay_product_ids, ',')) ELSE 0 END), 0) AS BIGINT) AS paid_items,
       min(action_time) AS first_time, max(action_time) AS last_time
FROM user_visit_action GROUP BY user_id
