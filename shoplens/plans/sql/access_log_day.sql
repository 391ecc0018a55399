SELECT line FROM access_log
WHERE len(string_split(line, ' ')) >= 4 AND starts_with(string_split(line, ' ')[4], '03/03/2026')
