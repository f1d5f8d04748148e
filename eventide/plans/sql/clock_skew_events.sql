SELECT event_id, file_no, user_id, event_time, arrived_at, (epoch_us(event_time) - epoch_us(arrived_at)) / 1e6 AS ahead_seconds FROM user_events WHERE event_time > arrived_at
