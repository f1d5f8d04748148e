WITH per_file AS (SELECT file_no, max(event_time) AS mx FROM user_events GROUP BY file_no),
wm AS (
  SELECT file_no,
    ((epoch_us(max(mx) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) // 1000) - 1000) * 1000 AS w_us
  FROM per_file),
rows_of AS (
  SELECT side, user_id, event_time FROM user_events JOIN wm USING (file_no), (VALUES ('true'), ('emitted')) AS s(side)
  WHERE event_time IS NOT NULL AND (side = 'true' OR w_us IS NULL OR epoch_us(event_time) > w_us)),
breaks AS (
  SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY side, user_id ORDER BY event_time) > 5000000 THEN 1 ELSE 0 END AS brk
  FROM rows_of),
numbered AS (SELECT *, sum(brk) OVER (PARTITION BY side, user_id ORDER BY event_time) AS sid FROM breaks),
closed AS (
  SELECT side, user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS number_events
  FROM numbered GROUP BY side, user_id, sid
  HAVING epoch_us(max(event_time)) + 5000000 <= (SELECT ((epoch_us(max(event_time)) // 1000) - 1000) * 1000 FROM user_events))
SELECT coalesce(t.user_id, e.user_id) AS user_id, coalesce(t.first_event_time, e.first_event_time) AS first_event_time,
  CASE WHEN e.side IS NULL THEN 'insert' WHEN t.side IS NULL THEN 'delete' ELSE 'update' END AS action,
  coalesce(t.last_event_time, e.last_event_time) AS last_event_time, coalesce(t.number_events, e.number_events) AS number_events
FROM (SELECT * FROM closed WHERE side = 'true') t FULL JOIN (SELECT * FROM closed WHERE side = 'emitted') e
  ON t.user_id IS NOT DISTINCT FROM e.user_id AND t.first_event_time = e.first_event_time
WHERE t.side IS NULL OR e.side IS NULL OR t.last_event_time <> e.last_event_time OR t.number_events <> e.number_events
