SELECT event_id, file_no, user_id, event_time, session_id FROM tagged_last WHERE session_last + INTERVAL 5 SECOND <= TIMESTAMPTZ '2025-03-30 12:00:00+00'
