SELECT event_id, file_no, user_id, event_time, gap_us / 1e6 AS time_diff FROM gaps
