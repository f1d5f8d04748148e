SELECT user_id, first_event_time, last_event_time, number_events FROM sessions
