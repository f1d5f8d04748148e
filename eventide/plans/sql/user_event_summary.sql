SELECT user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS number_events FROM user_events WHERE event_time IS NOT NULL GROUP BY user_id
