WITH p AS ({read_user_json})
SELECT user_id, 'Name: ' || coalesce(username, 'null') AS label FROM p
