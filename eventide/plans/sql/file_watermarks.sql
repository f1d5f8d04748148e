WITH per_file AS (
  SELECT file_no, count(*) AS rows, count(event_time) AS timed_rows, max(event_time) AS max_event_time
  FROM user_events GROUP BY file_no),
marks AS (
  SELECT *,
    make_timestamp(((epoch_us(max(max_event_time) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) // 1000) - 1000) * 1000)::TIMESTAMPTZ AS watermark
  FROM per_file),
late AS (
  SELECT e.file_no, count(*) AS late_rows
  FROM user_events e JOIN marks m USING (file_no)
  WHERE e.event_time IS NOT NULL AND e.event_time <= m.watermark
  GROUP BY e.file_no)
SELECT m.file_no, m.rows, m.timed_rows, m.max_event_time, m.watermark, coalesce(l.late_rows, 0) AS late_rows
FROM marks m LEFT JOIN late l USING (file_no)
