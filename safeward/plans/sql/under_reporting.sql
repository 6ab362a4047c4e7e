, per_dept AS (
  SELECT s.department, count(*) AS total_staff,
         sum((SELECT count(*) FROM inc_base i WHERE i.staff_id = s.staff_id)) AS incident_count
  FROM staff s WHERE s.department IS NOT NULL GROUP BY s.department
), ratios AS (
  SELECT *, (200 * incident_count + total_staff) // (2 * total_staff) AS hundredths FROM per_dept
)
SELECT department, CAST(incident_count AS BIGINT) AS incident_count, CAST(total_staff AS BIGINT) AS total_staff,
       CAST(hundredths / 100.0 AS DOUBLE) AS incidents_per_staff,
       CAST((2 * sum(hundredths) OVER () + count(*) OVER ()) // (2 * count(*) OVER ()) / 100.0 AS DOUBLE) AS avg_incidents_per_staff
FROM ratios ORDER BY incidents_per_staff, department
