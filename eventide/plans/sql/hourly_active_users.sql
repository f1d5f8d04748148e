SELECT date_trunc('hour', event_time) AS hour, count(*) AS events, count(DISTINCT user_id) AS users FROM user_events WHERE event_time IS NOT NULL GROUP BY 1
