WITH once AS (SELECT DISTINCT event_id, user_id, event_time FROM user_events WHERE event_time IS NOT NULL),
counted AS (
  SELECT user_id, event_time,
    count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
  FROM once),
peaks AS (SELECT *, max(n) OVER (PARTITION BY user_id) AS peak FROM counted)
SELECT user_id, peak AS peak_events, min(event_time) FILTER (WHERE n = peak) AS peak_start, count(*) AS number_events
FROM peaks GROUP BY user_id, peak
