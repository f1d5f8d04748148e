SELECT file_name, feed, modified_at, coalesce(bool_or(line_no = 0 AND line = header), false) AS header_ok, count(*) FILTER (WHERE line_no >= 1 AND line <> '') AS data_lines, count(*) FILTER (WHERE line_no >= 1 AND line <> '' AND status = 'ok') AS ok_lines, count(*) FILTER (WHERE line_no >= 1 AND line <> '') - count(*) FILTER (WHERE line_no >= 1 AND line <> '' AND status = 'ok') AS bad_lines FROM status GROUP BY file_name, feed, modified_at
