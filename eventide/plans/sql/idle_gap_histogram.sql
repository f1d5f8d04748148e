SELECT CAST(((((epoch_us(event_time) - gap_us) % 86400000000) + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day,
  CASE WHEN gap_us <= 10000000 THEN 5.0 WHEN gap_us <= 30000000 THEN 10.0 WHEN gap_us <= 60000000 THEN 30.0
       WHEN gap_us <= 300000000 THEN 60.0 WHEN gap_us <= 1800000000 THEN 300.0 WHEN gap_us <= 7200000000 THEN 1800.0
       ELSE 7200.0 END AS gap_from_seconds,
  CASE WHEN gap_us <= 10000000 THEN 10 WHEN gap_us <= 30000000 THEN 30 WHEN gap_us <= 60000000 THEN 60
       WHEN gap_us <= 300000000 THEN 300 WHEN gap_us <= 1800000000 THEN 1800 WHEN gap_us <= 7200000000 THEN 7200
       END AS gap_to_seconds,
  count(*) AS gaps, count(DISTINCT user_id) AS users
FROM gaps WHERE gap_us > 5000000
GROUP BY ALL
