, i AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE patient_id IS NULL) AS mp, count(*) FILTER (WHERE location_id IS NULL) AS ul,
    count(*) FILTER (WHERE category_flag = 'non-standard') AS nc, count(*) FILTER (WHERE severity_flag = 'non-standard') AS ns,
    count(*) FILTER (WHERE category <> category_reclassified) AS cm,
    count(*) FILTER (WHERE no_harm AND severity IN ('high', 'critical')) AS sm,
    count(*) FILTER (WHERE reported_ts < event_ts) AS il, count(*) FILTER (WHERE event_ts IS NULL) AS ex
  FROM inc_base
), a AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE orphan_flag) AS o,
         count(*) FILTER (WHERE status = 'unknown' OR status IS NULL) AS ic
  FROM act
)
SELECT CAST(i.total AS BIGINT) AS total_incidents,
  CAST(CASE WHEN i.total > 0 THEN (2000 * i.mp + i.total) // (2 * i.total) / 10.0 END AS DOUBLE) AS missing_patient_pct,
  CAST(CASE WHEN i.total > 0 THEN (2000 * i.ul + i.total) // (2 * i.total) / 10.0 END AS DOUBLE) AS unknown_location_pct,
  CAST(CASE WHEN i.total > 0 THEN (2000 * i.nc + i.total) // (2 * i.total) / 10.0 END AS DOUBLE) AS non_standard_category_pct,
  CAST(CASE WHEN i.total > 0 THEN (2000 * i.ns + i.total) // (2 * i.total) / 10.0 END AS DOUBLE) AS non_standard_severity_pct,
  CAST(CASE WHEN i.total > 0 THEN (2000 * i.cm + i.total) // (2 * i.total) / 10.0 END AS DOUBLE) AS category_mismatch_pct,
  CAST(CASE WHEN i.total > 0 THEN (2000 * i.sm + i.total) // (2 * i.total) / 10.0 END AS DOUBLE) AS severity_mismatch_pct,
  CAST(CASE WHEN i.total > 0 THEN (2000 * i.il + i.total) // (2 * i.total) / 10.0 END AS DOUBLE) AS illogical_pct,
  CAST(i.ex AS BIGINT) AS excluded_incidents,
  CAST(a.total AS BIGINT) AS total_actions,
  CAST(CASE WHEN a.total > 0 THEN (2000 * a.o + a.total) // (2 * a.total) / 10.0 END AS DOUBLE) AS orphan_pct,
  CAST(CASE WHEN a.total > 0 THEN (2000 * a.ic + a.total) // (2 * a.total) / 10.0 END AS DOUBLE) AS incomplete_pct
FROM i, a
