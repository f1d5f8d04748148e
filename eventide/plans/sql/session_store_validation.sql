WITH d AS (
  SELECT batch_id, user_id, first_event_time, last_event_time, number_events, written_at, count(*) AS copies
  FROM session_store GROUP BY ALL),
p AS (
  SELECT *, unnest([
    CASE WHEN last_event_time < first_event_time THEN 'last_before_first' END,
    CASE WHEN number_events IS NULL THEN 'null_count' END,
    CASE WHEN number_events < 1 THEN 'bad_count' END,
    CASE WHEN copies > 1 THEN 'repeated' END]) AS problem
  FROM d)
SELECT * FROM p WHERE problem IS NOT NULL
