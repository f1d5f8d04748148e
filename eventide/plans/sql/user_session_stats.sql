SELECT user_id, count(*) AS sessions, sum(number_events) AS events, min(first_event_time) AS first_seen, max(last_event_time) AS last_seen, sum(epoch_us(last_event_time) - epoch_us(first_event_time)) / 1e6 AS total_session_seconds, max(epoch_us(last_event_time) - epoch_us(first_event_time)) / 1e6 AS longest_session_seconds FROM sessions GROUP BY user_id
