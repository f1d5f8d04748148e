-- Running sums of break flags use the default RANGE frame over time, so tied rows always share a session.
-- Shared prefix: timed user events with their 5-second gap session number.
WITH gaps AS (
  SELECT event_id, file_no, user_id, event_time, arrived_at,
    epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS gap_us
  FROM user_events WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id, file_no)),
tagged AS (
  SELECT *, CASE WHEN gap_us > 5000000 THEN 1 ELSE 0 END AS session_break,
    CAST(sum(CASE WHEN gap_us > 5000000 THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_id ORDER BY event_time) AS BIGINT) AS session_id
  FROM gaps),
tagged_last AS (
  SELECT *, max(event_time) OVER (PARTITION BY user_id, session_id) AS session_last FROM tagged),
sessions AS (
  SELECT user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    count(*) AS number_events, count(DISTINCT file_no) AS files
  FROM tagged GROUP BY user_id, session_id)
