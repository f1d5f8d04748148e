WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
  FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
placed AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort FROM weeks),
active AS (SELECT cohort, week, count(*) AS users FROM placed GROUP BY cohort, week)
SELECT a.cohort AS cohort_week, CAST((a.week - a.cohort) // 7 AS INT) AS week_number,
  c.users AS cohort_users, a.users AS active_users, a.users / c.users AS retention
FROM active a JOIN active c ON c.cohort = a.cohort AND c.week = a.cohort
