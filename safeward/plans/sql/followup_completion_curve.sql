, durations AS (
  SELECT s.department, a.completed_date IS NOT NULL AS finished,
    date_diff('day', CAST(i.reported_ts AS DATE), coalesce(a.completed_date, DATE '{AS_OF}')) AS days
  FROM act a JOIN inc i USING (incident_id) JOIN dept_staff s ON s.staff_id = a.staff_id
  WHERE i.reported_ts IS NOT NULL AND (a.completed_date IS NOT NULL OR a.status = 'pending')
),
steps AS (
  SELECT d.department, d.days, count(*) FILTER (WHERE finished) AS completed,
    (SELECT count(*) FROM durations o WHERE o.department = d.department AND o.days >= d.days) AS at_risk
  FROM durations d WHERE days >= 0 GROUP BY d.department, d.days HAVING completed > 0
)
SELECT s.department, s.days, s.at_risk, s.completed,
  (SELECT product(1 - e.completed / e.at_risk) FROM steps e
   WHERE e.department = s.department AND e.days <= s.days) AS open_share
FROM steps s
