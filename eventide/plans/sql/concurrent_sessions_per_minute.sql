SELECT m.minute, count(*) AS active_sessions
FROM sessions s,
  LATERAL (SELECT unnest(generate_series(date_trunc('minute', s.first_event_time),
                                         date_trunc('minute', s.last_event_time),
                                         INTERVAL 1 MINUTE)) AS minute) m
GROUP BY m.minute
