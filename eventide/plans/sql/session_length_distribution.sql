SELECT number_events, count(*) AS sessions FROM sessions GROUP BY number_events
