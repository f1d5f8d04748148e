WITH j AS (
  SELECT e.file_no, e.event_id, e.user_id, e.event_time, e.company_id, c.id, c.size
  FROM company_events e JOIN companies c ON e.company_id = c.id),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_no ORDER BY user_id NULLS FIRST, event_id NULLS FIRST, size NULLS FIRST) AS INTEGER) AS rank FROM j)
SELECT file_no, rank, event_id, user_id, event_time, company_id, id, size FROM r WHERE rank <= 20
