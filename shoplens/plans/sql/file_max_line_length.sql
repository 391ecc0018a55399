SELECT file_path, CAST(max(length(value)) AS INTEGER) AS max_length FROM text_lines GROUP BY file_path
