SELECT file_path, list(value ORDER BY line_no) AS lines FROM text_lines GROUP BY file_path
