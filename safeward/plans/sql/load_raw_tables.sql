SELECT 'persons' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT person_id FROM persons WHERE person_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM persons
UNION ALL
SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM patients
UNION ALL
SELECT 'staff' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE staff_id IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM staff
UNION ALL
SELECT 'locations' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM locations)) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT location_id FROM locations WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM locations
UNION ALL
SELECT 'raw_incidents' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_incidents)) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT incident_id FROM raw_incidents WHERE incident_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM raw_incidents
UNION ALL
SELECT 'raw_actions' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_actions)) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE action_id IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT action_id FROM raw_actions WHERE action_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM raw_actions
