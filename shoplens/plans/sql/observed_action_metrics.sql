WITH parsed AS ({read_actions})
SELECT (SELECT count(*) FROM parsed) AS good_lines,
       (SELECT count(*) FROM action_log) - (SELECT count(*) FROM parsed) AS bad_lines,
       (SELECT count(*) FROM parsed WHERE click_category_id IS NOT NULL AND click_category_id <> -1) AS click_rows
