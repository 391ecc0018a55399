WITH clicks AS ({read_ad_clicks}),
p AS ({read_user_json})
SELECT c."partition", c."offset", c.userid, c.adid, p.username, p.age
FROM clicks c LEFT JOIN p ON p.user_id IS NOT NULL AND c.userid = CAST(p.user_id AS VARCHAR)
