SELECT CAST(timezone('UTC', first_event_time) AS DATE) AS day, count(*) AS sessions, sum(number_events) AS events, count(DISTINCT user_id) AS users, sum(number_events) / count(*) AS avg_events, avg(epoch_us(last_event_time) - epoch_us(first_event_time)) / 1e6 AS avg_duration_seconds FROM sessions GROUP BY 1
