SELECT s.user_id, s.first_event_time, s.last_event_time, s.number_events,
  k.company_id, k.event_time AS company_seen_at, c.size
FROM sessions s
ASOF LEFT JOIN (
  SELECT user_id, event_time, arg_max(company_id, event_id) AS company_id
  FROM company_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND company_id IN (SELECT id FROM companies)
  GROUP BY user_id, event_time) k
ON s.user_id = k.user_id AND s.first_event_time >= k.event_time
LEFT JOIN (SELECT id, min(size) AS size FROM companies GROUP BY id) c ON c.id = k.company_id
