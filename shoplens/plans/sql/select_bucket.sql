WITH n AS (
  SELECT file_path, line_no, value, row_number() OVER (ORDER BY file_path, line_no) - 1 AS i,
         count(*) OVER () AS total
  FROM text_lines
)
SELECT file_path, line_no, value FROM n WHERE ((i + 1) * 4 - 1) // total = 1
