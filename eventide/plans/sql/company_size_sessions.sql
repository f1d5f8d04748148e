WITH m AS (
  SELECT user_id, company_id, event_time, event_id FROM company_events
  WHERE event_time IS NOT NULL AND company_id IN (SELECT id FROM companies)),
g AS (
  SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER w > 5000000 THEN 1 ELSE 0 END AS brk
  FROM m WINDOW w AS (PARTITION BY user_id, company_id ORDER BY event_time, event_id)),
s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id, company_id ORDER BY event_time) AS sid FROM g),
sessions AS (
  SELECT user_id, company_id, sid, count(*) AS number_events FROM s GROUP BY user_id, company_id, sid),
bands AS (
  SELECT DISTINCT id,
    CASE WHEN size IS NULL THEN 'unknown'
         WHEN size >= 10000 THEN '10000+'
         WHEN size >= 1000 THEN '1000-9999'
         WHEN size >= 500 THEN '500-999'
         WHEN size >= 100 THEN '100-499'
         ELSE 'under 100' END AS size_band
  FROM companies)
SELECT b.size_band, count(*) AS sessions, count(DISTINCT x.user_id) AS users, sum(x.number_events) AS events
FROM sessions x JOIN bands b ON x.company_id = b.id
GROUP BY b.size_band
