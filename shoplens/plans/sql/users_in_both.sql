WITH clicks AS ({read_ad_clicks})
SELECT DISTINCT user_id FROM user_visit_action
WHERE user_id IN (SELECT try_cast(userid AS BIGINT) FROM clicks)
