SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id, count(*) AS sessions, sum(number_events) AS events FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY sessions DESC, user_id LIMIT 20
