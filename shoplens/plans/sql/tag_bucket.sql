WITH n AS (
  SELECT file_path, line_no, row_number() OVER (ORDER BY file_path, line_no) - 1 AS i,
         count(*) OVER () AS total
  FROM text_lines
)
SELECT file_path, line_no, CAST(((i + 1) * 4 - 1) // total AS INTEGER) AS bucket FROM n
