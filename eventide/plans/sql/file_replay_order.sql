SELECT file_name, feed, modified_at, row_number() OVER (PARTITION BY feed ORDER BY modified_at, file_name) AS replay_position FROM (SELECT DISTINCT file_name, feed, modified_at FROM landing_lines)
