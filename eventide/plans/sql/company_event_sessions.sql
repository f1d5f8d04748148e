WITH m AS (
  SELECT user_id, company_id, event_time, event_id FROM company_events
  WHERE event_time IS NOT NULL AND company_id IN (SELECT id FROM companies)),
g AS (
  SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER w > 5000000 THEN 1 ELSE 0 END AS brk
  FROM m WINDOW w AS (PARTITION BY user_id, company_id ORDER BY event_time, event_id)),
s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id, company_id ORDER BY event_time) AS sid FROM g)
SELECT user_id, company_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS number_events
FROM s GROUP BY user_id, company_id, sid
