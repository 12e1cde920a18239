SELECT seq, value FROM text_lines
