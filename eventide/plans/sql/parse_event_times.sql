SELECT file_name, line_no, f2 AS time_text, parsed AS event_time FROM timed WHERE line_no >= 1 AND line <> ''
