WITH w AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
SELECT word, CAST(count(*) AS INTEGER) AS count FROM w GROUP BY word
