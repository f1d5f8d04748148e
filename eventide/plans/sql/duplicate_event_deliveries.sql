SELECT event_id, count(*) AS copies, count(DISTINCT file_no) AS files, min(file_no) AS first_file_no, max(file_no) AS last_file_no FROM user_events GROUP BY event_id HAVING count(*) > 1
