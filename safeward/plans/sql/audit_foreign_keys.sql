, fk AS (
  SELECT 'patients' AS table_name, 'patients.person_id->persons' AS rule, count(c.person_id) AS n,
         count(*) FILTER (WHERE c.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM persons x WHERE x.person_id = c.person_id)) AS v
  FROM patients c
  UNION ALL
  SELECT 'incidents' AS table_name, 'incidents.incident_id->raw_incidents' AS rule, count(c.incident_id) AS n,
         count(*) FILTER (WHERE c.incident_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_incidents x WHERE x.incident_id = c.incident_id)) AS v
  FROM inc_base c
  UNION ALL
  SELECT 'incidents' AS table_name, 'incidents.patient_id->patients' AS rule, count(c.patient_id) AS n,
         count(*) FILTER (WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients x WHERE x.patient_id = c.patient_id)) AS v
  FROM inc_base c
  UNION ALL
  SELECT 'incidents' AS table_name, 'incidents.location_id->locations' AS rule, count(c.location_id) AS n,
         count(*) FILTER (WHERE c.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations x WHERE x.location_id = c.location_id)) AS v
  FROM inc_base c
  UNION ALL
  SELECT 'incidents' AS table_name, 'incidents.staff_id->staff' AS rule, count(c.staff_id) AS n,
         count(*) FILTER (WHERE c.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff x WHERE x.staff_id = c.staff_id)) AS v
  FROM inc_base c
  UNION ALL
  SELECT 'actions' AS table_name, 'actions.action_id->raw_actions' AS rule, count(c.action_id) AS n,
         count(*) FILTER (WHERE c.action_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_actions x WHERE x.action_id = c.action_id)) AS v
  FROM act c
  UNION ALL
  SELECT 'actions' AS table_name, 'actions.incident_id->incidents' AS rule, count(c.incident_id) AS n,
         count(*) FILTER (WHERE c.incident_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM inc_base x WHERE x.incident_id = c.incident_id)) AS v
  FROM act c
  UNION ALL
  SELECT 'actions' AS table_name, 'actions.staff_id->staff' AS rule, count(c.staff_id) AS n,
         count(*) FILTER (WHERE c.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff x WHERE x.staff_id = c.staff_id)) AS v
  FROM act c
)
SELECT table_name, rule, CAST(n AS BIGINT) AS rows_checked, CAST(v AS BIGINT) AS violations FROM fk
