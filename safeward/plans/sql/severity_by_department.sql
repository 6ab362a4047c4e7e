SELECT d.department, CAST(count(*) AS BIGINT) AS total_incidents,
  CAST(count(*) FILTER (WHERE severity = 'low') AS BIGINT) AS low,
  CAST(count(*) FILTER (WHERE severity = 'medium') AS BIGINT) AS medium,
  CAST(count(*) FILTER (WHERE severity = 'high') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE severity = 'critical') AS BIGINT) AS critical,
  CAST(count(*) FILTER (WHERE severity IS NULL) AS BIGINT) AS unknown
FROM inc_base i JOIN dept_staff d ON d.staff_id = i.staff_id
GROUP BY d.department ORDER BY 2 DESC, 1
