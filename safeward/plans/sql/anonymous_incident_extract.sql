, born AS (
  SELECT p.patient_id,
    CASE WHEN regexp_full_match(q.dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
      THEN year(CAST(try_strptime(q.dob, ['%Y-%m-%d', '%Y/%m/%d', '%d.%m.%Y']) AS DATE)) END AS birth_year
  FROM patients p LEFT JOIN persons q USING (person_id)
),
facts AS (
  SELECT i.patient_id, CAST(year(i.event_ts) AS INTEGER) AS event_year, s.department,
    CAST(b.birth_year // 10 * 10 AS INTEGER) AS birth_decade, l.location_type, i.category, i.severity
  FROM inc i LEFT JOIN born b USING (patient_id) LEFT JOIN staff s ON s.staff_id = i.staff_id
  LEFT JOIN locations l ON l.location_id = i.location_id
),
shared AS (
  SELECT event_year, department, birth_decade, count(DISTINCT patient_id) AS patients FROM facts GROUP BY ALL
)
SELECT f.event_year, f.department, f.birth_decade, f.location_type, f.category, f.severity
FROM facts f JOIN shared s ON f.event_year IS NOT DISTINCT FROM s.event_year
  AND f.department IS NOT DISTINCT FROM s.department AND f.birth_decade IS NOT DISTINCT FROM s.birth_decade
WHERE f.patient_id IS NULL OR s.patients >= 5
