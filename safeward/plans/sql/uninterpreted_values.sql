, typed AS (
  SELECT 'event_ts' AS source_column, r.event_ts AS v FROM ri r JOIN inc_base b USING (incident_id)
    WHERE b.event_ts IS NULL AND b.event_ts_flag IS DISTINCT FROM 'missing'
  UNION ALL SELECT 'reported_ts', r.reported_ts FROM ri r JOIN inc_base b USING (incident_id)
    WHERE b.reported_ts IS NULL AND b.reported_ts_flag IS DISTINCT FROM 'missing'
  UNION ALL SELECT 'category', r.category FROM ri r JOIN inc_base b USING (incident_id)
    WHERE b.category IS NULL AND b.category_flag IS DISTINCT FROM 'missing'
  UNION ALL SELECT 'severity', r.severity FROM ri r JOIN inc_base b USING (incident_id)
    WHERE b.severity IS NULL AND b.severity_flag IS DISTINCT FROM 'missing'
  UNION ALL SELECT 'patient_key_raw', r.patient_key_raw FROM ri r JOIN inc_base b USING (incident_id)
    WHERE b.patient_id IS NULL
  UNION ALL SELECT 'location_raw', r.location_raw FROM ri r JOIN inc_base b USING (incident_id)
    WHERE b.location_id IS NULL
  UNION ALL SELECT 'due_date', r.due_date FROM ra r JOIN act a USING (action_id)
    WHERE a.due_date IS NULL AND a.due_date_flag IS DISTINCT FROM 'missing'
  UNION ALL SELECT 'completed_on', r.completed_on FROM ra r JOIN act a USING (action_id)
    WHERE a.completed_date IS NULL AND a.completed_date_flag IS DISTINCT FROM 'missing'
  UNION ALL SELECT 'status', status FROM ra WHERE status NOT IN ('done', 'wip', 'open')
)
SELECT source_column, regexp_replace(v, '[0-9]', '9', 'g') AS value_form,
       count(*) AS occurrences, min(v) AS example
FROM typed WHERE v IS NOT NULL GROUP BY 1, 2
