SELECT e.event_id, e.user_id, e.event_time, e.company_id, e.file_no, c.id, c.size FROM company_events e JOIN companies c ON e.company_id = c.id
