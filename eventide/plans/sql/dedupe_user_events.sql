SELECT event_id, user_id, event_time, file_no, arrived_at FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_no) = 1
