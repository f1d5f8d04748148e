SELECT user_id, first_event_time, last_event_time, number_events, files FROM sessions WHERE files > 1
