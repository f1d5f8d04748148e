WITH per_file AS (
  SELECT file_no, max(event_time) AS max_event_time FROM user_events GROUP BY file_no),
marks AS (
  SELECT file_no,
    make_timestamp(((epoch_us(max(max_event_time) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) // 1000) - 1000) * 1000)::TIMESTAMPTZ AS watermark
  FROM per_file)
SELECT e.user_id, count(*) AS timed_rows,
  count(*) FILTER (WHERE e.event_time <= m.watermark) AS late_rows,
  count(DISTINCT e.file_no) FILTER (WHERE e.event_time <= m.watermark) AS late_files
FROM user_events e JOIN marks m USING (file_no)
WHERE e.event_time IS NOT NULL
GROUP BY e.user_id
