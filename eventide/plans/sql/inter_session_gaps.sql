SELECT user_id, event_time AS session_start, event_time - to_microseconds(gap_us) AS previous_session_end, gap_us / 1e6 AS idle_seconds FROM gaps WHERE gap_us > 5000000
