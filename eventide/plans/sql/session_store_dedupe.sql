SELECT DISTINCT batch_id, user_id, first_event_time, last_event_time, number_events, written_at FROM session_store
