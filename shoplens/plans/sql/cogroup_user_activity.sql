WITH clicks AS ({read_ad_clicks}),
ads AS (SELECT userid AS user_id, list_sort(list(CAST(adid AS BIGINT))) AS ad_ids FROM clicks GROUP BY ALL),
pages AS (SELECT CAST(user_id AS VARCHAR) AS user_id, list_sort(list(page_id)) AS page_ids
          FROM user_visit_action GROUP BY ALL)
SELECT user_id, coalesce(ad_ids, []::BIGINT[]) AS ad_ids, coalesce(page_ids, []::BIGINT[]) AS page_ids
FROM ads FULL JOIN pages USING (user_id)
