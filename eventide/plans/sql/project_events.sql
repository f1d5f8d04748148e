SELECT user_id, event_time FROM user_events
