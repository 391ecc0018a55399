SELECT file_path, line_no, value FROM text_lines ORDER BY file_path, line_no LIMIT 5
