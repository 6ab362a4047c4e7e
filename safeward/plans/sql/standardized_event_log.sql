, leading_date AS (
  SELECT *, regexp_extract(event_ts, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})', 1) AS d
  FROM ts_parsed
), dated AS (
  SELECT incident_id, CAST(ev AS DATE) AS exact_day,
    CAST(CASE WHEN d <> '' THEN try_strptime(d, ['%Y-%m-%d', '%d.%m.%Y']) END AS DATE) AS typed_day,
    CAST(CASE WHEN event_ts ILIKE '%yesterday%' THEN CAST(rp AS DATE) - 1
              WHEN event_ts ILIKE '%around%' THEN CAST(rp AS DATE) END AS DATE) AS told_day
  FROM leading_date
)
SELECT incident_id, coalesce(exact_day, typed_day, told_day) AS event_date,
  CASE WHEN exact_day IS NOT NULL THEN 'exact' WHEN typed_day IS NOT NULL THEN 'date'
       WHEN told_day IS NOT NULL THEN 'relative' END AS date_basis
FROM dated
