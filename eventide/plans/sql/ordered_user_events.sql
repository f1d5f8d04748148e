SELECT event_id, file_no, user_id, event_time, row_number() OVER (PARTITION BY user_id ORDER BY event_time NULLS LAST, event_id, file_no) AS position FROM user_events
