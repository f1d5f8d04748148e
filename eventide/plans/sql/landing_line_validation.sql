SELECT file_name, line_no, feed, status FROM status
