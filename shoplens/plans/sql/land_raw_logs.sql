WITH c AS (
  SELECT 'action_log' AS source, (SELECT count(*) FROM action_log) AS records,
         (SELECT count(*) FROM ({read_actions})) AS good, 0 AS skipped
  UNION ALL
  SELECT 'access_log', (SELECT count(*) FROM access_log), (SELECT count(*) FROM ({read_access_log})), 0
  UNION ALL
  SELECT 'ad_click_stream', (SELECT count(*) FROM ad_click_stream), (SELECT count(*) FROM ({read_ad_clicks})),
         (SELECT count(*) - count(DISTINCT ("partition", "offset")) FROM ad_click_stream)
  UNION ALL
  SELECT 'user_json', (SELECT count(*) FROM user_json), (SELECT count(*) FROM ({read_user_json})),
         (SELECT count(*) FROM user_json WHERE line = '')
)
SELECT source, records, good, records - good - skipped AS bad, skipped FROM c
