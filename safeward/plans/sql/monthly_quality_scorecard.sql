SELECT CAST(date_trunc('month', event_ts) AS DATE) AS event_month, CAST(count(*) AS BIGINT) AS total_incidents,
  CAST((2000 * count(*) FILTER (WHERE patient_id IS NULL) + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS missing_patient_pct,
  CAST((2000 * count(*) FILTER (WHERE location_id IS NULL) + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS unknown_location_pct,
  CAST((2000 * count(*) FILTER (WHERE category_flag = 'non-standard') + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS non_standard_category_pct,
  CAST((2000 * count(*) FILTER (WHERE severity_flag = 'non-standard') + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS non_standard_severity_pct,
  CAST((2000 * count(*) FILTER (WHERE reported_ts < event_ts) + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS illogical_pct
FROM inc_base GROUP BY 1 ORDER BY 1 NULLS LAST
