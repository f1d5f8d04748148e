SELECT event_id, file_no, user_id, event_time, session_id FROM tagged
