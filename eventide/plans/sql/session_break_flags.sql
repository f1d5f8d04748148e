SELECT event_id, file_no, user_id, event_time, CAST(session_break AS INTEGER) AS session_break FROM tagged
