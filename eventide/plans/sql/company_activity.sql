SELECT company_id, count(*) AS events, count(DISTINCT user_id) AS users, min(event_time) AS first_event_time, max(event_time) AS last_event_time FROM company_events WHERE company_id IN (SELECT id FROM companies) GROUP BY company_id
