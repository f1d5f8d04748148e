WITH per_file AS (
  SELECT user_id, file_no, max(event_time) AS fmax FROM user_events WHERE event_time IS NOT NULL GROUP BY user_id, file_no),
running AS (
  SELECT user_id, file_no, max(fmax) OVER (PARTITION BY user_id ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM per_file)
SELECT e.event_id, e.file_no, e.user_id, e.event_time, (epoch_us(r.m) - epoch_us(e.event_time)) / 1e6 AS behind_seconds
FROM user_events e JOIN running r ON e.user_id IS NOT DISTINCT FROM r.user_id AND e.file_no = r.file_no
WHERE e.event_time < r.m
