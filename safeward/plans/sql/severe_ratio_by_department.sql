SELECT d.department, CAST(count(*) AS BIGINT) AS total_incidents,
  CAST(count(*) FILTER (WHERE severity IN ('high', 'critical')) AS BIGINT) AS high_critical_count,
  CAST((2000 * count(*) FILTER (WHERE severity IN ('high', 'critical')) + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS severity_ratio_pct
FROM inc_base i JOIN dept_staff d ON d.staff_id = i.staff_id
GROUP BY d.department ORDER BY 4 DESC, 1
