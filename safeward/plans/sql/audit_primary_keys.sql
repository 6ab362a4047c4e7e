, pk AS (
  SELECT 'persons' AS table_name, count(*) AS n, count(*) - count(DISTINCT person_id) AS v FROM persons
  UNION ALL
  SELECT 'patients' AS table_name, count(*) AS n, count(*) - count(DISTINCT patient_id) AS v FROM patients
  UNION ALL
  SELECT 'staff' AS table_name, count(*) AS n, count(*) - count(DISTINCT staff_id) AS v FROM staff
  UNION ALL
  SELECT 'locations' AS table_name, count(*) AS n, count(*) - count(DISTINCT location_id) AS v FROM locations
  UNION ALL
  SELECT 'raw_incidents' AS table_name, count(*) AS n, count(*) - count(DISTINCT incident_id) AS v FROM raw_incidents
  UNION ALL
  SELECT 'raw_actions' AS table_name, count(*) AS n, count(*) - count(DISTINCT action_id) AS v FROM raw_actions
  UNION ALL
  SELECT 'incidents' AS table_name, count(*) AS n, count(*) - count(DISTINCT incident_id) AS v FROM inc_base
  UNION ALL
  SELECT 'actions' AS table_name, count(*) AS n, count(*) - count(DISTINCT action_id) AS v FROM act
)
SELECT table_name, 'primary_key' AS rule, CAST(n AS BIGINT) AS rows_checked, CAST(v AS BIGINT) AS violations FROM pk
