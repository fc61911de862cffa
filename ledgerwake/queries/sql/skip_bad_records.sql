SELECT file_path, line_text FROM decoded_lines WHERE outcome = 'rejected'
