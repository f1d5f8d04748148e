SELECT event_id, user_id, event_time, company_id, file_no, CASE WHEN company_id IS NULL THEN 'null_company' ELSE 'unknown_company' END AS reason FROM company_events e WHERE company_id IS NULL OR company_id NOT IN (SELECT id FROM companies)
