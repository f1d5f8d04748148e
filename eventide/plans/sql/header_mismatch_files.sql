SELECT file_name, feed, line AS first_line, coalesce(len(parts) = want AND parts[1] <> '' AND parsed IS NOT NULL, false) AS looks_like_data FROM timed WHERE line_no = 0 AND line <> header
