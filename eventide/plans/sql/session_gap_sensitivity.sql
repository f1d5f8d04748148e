WITH prev AS (
  SELECT event_time,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id, file_no)) AS d
  FROM user_events WHERE event_time IS NOT NULL),
gaps(gap_seconds) AS (VALUES (1.0), (2.0), (5.0), (10.0), (30.0), (60.0), (300.0), (600.0), (1800.0), (3600.0))
SELECT g.gap_seconds, count(p.event_time) AS sessions,
  (SELECT count(*) FROM prev) / nullif(count(p.event_time), 0) AS events_per_session
FROM gaps g LEFT JOIN prev p ON p.d IS NULL OR p.d > g.gap_seconds * 1000000
GROUP BY g.gap_seconds
