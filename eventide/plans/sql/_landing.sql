-- Shared prefix: landed lines split into fields, quotes removed, time text checked strictly.
WITH split AS (
  SELECT *, string_split(line, ',') AS parts,
    CASE feed WHEN 'user_events' THEN 2 WHEN 'company_events' THEN 3 END AS want,
    CASE feed WHEN 'user_events' THEN 'user_id,event_time' WHEN 'company_events' THEN 'user_id,event_time,company_id' END AS header
  FROM landing_lines),
fields AS (
  SELECT *,
    CASE WHEN length(parts[1]) >= 2 AND starts_with(parts[1], '"') AND ends_with(parts[1], '"') THEN parts[1][2:-2] ELSE parts[1] END AS f1,
    CASE WHEN len(parts) >= 2 THEN CASE WHEN length(parts[2]) >= 2 AND starts_with(parts[2], '"') AND ends_with(parts[2], '"') THEN parts[2][2:-2] ELSE parts[2] END END AS f2,
    CASE WHEN len(parts) >= 3 THEN CASE WHEN length(parts[3]) >= 2 AND starts_with(parts[3], '"') AND ends_with(parts[3], '"') THEN parts[3][2:-2] ELSE parts[3] END END AS f3
  FROM split),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f2, '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?') THEN
      try_strptime(
        regexp_extract(f2, '^(\d{4}-\d{2}-\d{2})[ T]', 1) || ' ' ||
        regexp_extract(f2, '[ T](\d{2}:\d{2}:\d{2})', 1) || '.' ||
        rpad(regexp_extract(f2, ':\d{2}\.(\d{1,6})', 1), 6, '0') ||
        CASE WHEN regexp_extract(f2, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(f2, '([+-]\d{2}:\d{2})$', 1) END,
        '%Y-%m-%d %H:%M:%S.%f%z') END AS parsed
  FROM fields),
status AS (
  SELECT *, CASE
    WHEN line_no = 0 THEN 'header'
    WHEN line = '' THEN 'blank'
    WHEN len(parts) < want THEN 'missing_field'
    WHEN len(parts) > want THEN 'extra_field'
    WHEN f1 = '' THEN 'null_user'
    WHEN parsed IS NULL THEN 'bad_time'
    WHEN want >= 3 AND f3 = '' THEN 'null_company'
    ELSE 'ok' END AS status
  FROM timed)
