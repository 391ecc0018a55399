SELECT file_path, line_no, value FROM text_lines WHERE contains(value, 'qui')
