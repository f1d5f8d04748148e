WITH per_file AS (
  SELECT file_no, max(event_time) AS max_event_time FROM user_events GROUP BY file_no),
marks AS (
  SELECT file_no,
    epoch_us(max(max_event_time) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) // 1000 AS prior_ms
  FROM per_file),
delays(delay_seconds) AS (VALUES (0.0), (1.0), (2.0), (5.0), (10.0), (30.0), (60.0), (300.0), (600.0), (1800.0), (3600.0)),
file_delays AS (
  SELECT m.file_no, d.delay_seconds,
    make_timestamp((m.prior_ms - CAST(d.delay_seconds * 1000 AS BIGINT)) * 1000)::TIMESTAMPTZ AS watermark
  FROM marks m, delays d)
SELECT f.file_no, f.delay_seconds, f.watermark, count(e.event_time) AS late_rows
FROM file_delays f LEFT JOIN user_events e
  ON e.file_no = f.file_no AND e.event_time IS NOT NULL AND e.event_time <= f.watermark
GROUP BY f.file_no, f.delay_seconds, f.watermark
