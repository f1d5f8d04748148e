SELECT user_id, first_event_time, last_event_time, number_events FROM sessions WHERE last_event_time + INTERVAL 5 SECOND <= TIMESTAMPTZ '2025-03-30 12:00:00+00'
