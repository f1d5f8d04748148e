WITH blocks AS (
  SELECT user_id, least(first_event_time, last_event_time) AS s, greatest(first_event_time, last_event_time) AS e,
    CAST(number_events AS BIGINT) AS n, true AS st
  FROM (SELECT DISTINCT * FROM session_store)
  UNION ALL
  SELECT user_id, event_time, event_time, 1, false FROM user_events WHERE event_time IS NOT NULL),
b AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
      OR epoch_us(s) - epoch_us(max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) > 5000000
    THEN 1 ELSE 0 END AS brk
  FROM blocks),
c AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY s) AS sid FROM b)
SELECT user_id, min(s) AS first_event_time, max(e) AS last_event_time,
  CASE WHEN bool_or(n IS NULL) THEN NULL ELSE sum(n) END AS number_events, bool_or(st) AS from_store
FROM c GROUP BY user_id, sid
