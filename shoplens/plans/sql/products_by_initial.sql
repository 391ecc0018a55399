SELECT substr(product_name, 1, 1) AS initial, list_sort(list(product_id)) AS product_ids
FROM product_info GROUP BY ALL
