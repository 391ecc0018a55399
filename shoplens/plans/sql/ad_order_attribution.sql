WITH c AS ({read_ad_clicks}),
o AS (
  SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS userid,
         epoch_ms(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS t, len(string_split(order_product_ids, ',')) AS items
  FROM user_visit_action WHERE order_product_ids <> 'null'
),
m AS (
  SELECT o.id, o.items, c.adid, row_number() OVER (PARTITION BY o.id ORDER BY c.ts_ms DESC, c.adid) AS n
  FROM o JOIN c ON o.userid = c.userid AND c.ts_ms BETWEEN o.t - 86400000 AND o.t
),
r AS (SELECT adid, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items FROM m WHERE n = 1 GROUP BY adid),
a AS (SELECT adid, count(*) AS clicks FROM c GROUP BY adid)
SELECT adid, clicks, coalesce(orders, 0) AS orders, coalesce(items, 0) AS ordered_items,
       coalesce(orders, 0) / clicks AS order_rate
FROM a LEFT JOIN r USING (adid)
