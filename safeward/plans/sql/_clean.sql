-- Clean incidents and actions from the six raw tables, in DuckDB.
-- Written independently of the Spark jobs as a brute-force statement of the rules:
-- duplicate scoring here enumerates every same-patient pair.
WITH
ri AS (SELECT DISTINCT * FROM raw_incidents),
ra AS (SELECT DISTINCT * FROM raw_actions),
pv2 AS (
  SELECT p.*,
    CASE
      WHEN mrn_norm IS NULL THEN NULL
      WHEN NOT contains(mrn_norm, 'O') THEN mrn_norm
      WHEN (CASE WHEN suffix(mrn_norm, 'O')
                 THEN left(mrn_norm, length(mrn_norm) - 1) || right(CAST(patient_id AS VARCHAR), 1)
                 ELSE mrn_norm END) = lpad(CAST(patient_id AS VARCHAR), 10, '0')
        THEN lpad(CAST(patient_id AS VARCHAR), 10, '0')
    END AS mrn_v2
  FROM patients p
),
ts_prefix AS (
  SELECT ri.*,
    regexp_extract(event_ts, '^([0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}(:[0-9]{2})?', 0) AS ev_m,
    regexp_extract(reported_ts, '^([0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}(:[0-9]{2})?', 0) AS rp_m
  FROM ri
),
ts_parsed AS (
  SELECT *,
    CASE WHEN ev_m <> '' THEN CAST(try_strptime(ev_m, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS TIMESTAMP) END AS ev,
    CASE WHEN rp_m <> '' THEN CAST(try_strptime(rp_m, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS TIMESTAMP) END AS rp,
    lower(trim(category, ' ')) AS cat_t,
    lower(trim(severity, ' ')) AS sev_t
  FROM ts_prefix
),
mrn_lookup AS (
  SELECT mrn_v2, min(patient_id) AS pid FROM pv2 WHERE mrn_v2 IS NOT NULL GROUP BY mrn_v2
),
loc_lookup AS (
  SELECT location_code, min(location_id) AS lid FROM locations WHERE location_code IS NOT NULL GROUP BY location_code
),
inc_base AS (
  SELECT
    t.incident_id,
    t.ev AS event_ts,
    CASE WHEN t.ev IS NOT NULL THEN NULL
         WHEN t.event_ts IS NULL OR trim(t.event_ts, ' ') IN ('', '??', 'n/a') THEN 'missing'
         WHEN lower(t.event_ts) LIKE '%yesterday%' OR lower(t.event_ts) LIKE '%around%' THEN 'unparsable'
         WHEN t.ev_m <> '' THEN 'unparsable' END AS event_ts_flag,
    t.rp AS reported_ts,
    CASE WHEN t.rp IS NOT NULL THEN NULL
         WHEN t.reported_ts IS NULL OR trim(t.reported_ts, ' ') IN ('', '??', 'n/a') THEN 'missing'
         WHEN lower(t.reported_ts) LIKE '%yesterday%' OR lower(t.reported_ts) LIKE '%around%' THEN 'unparsable'
         WHEN t.rp_m <> '' THEN 'unparsable' END AS reported_ts_flag,
    CAST(CASE WHEN t.rp >= t.ev THEN date_diff('day', CAST(t.ev AS DATE), CAST(t.rp AS DATE)) END AS INTEGER) AS delay_days,
    coalesce(t.patient_id,
      CASE WHEN t.patient_key_raw IS NOT NULL AND NOT contains(t.patient_key_raw, 'O') THEN ml.pid END) AS patient_id,
    coalesce(t.location_id, ll.lid) AS location_id,
    t.staff_id,
    CASE t.cat_t
      WHEN 'equipment failure' THEN 'equipment failure' WHEN 'equipmnt fail' THEN 'equipment failure'
      WHEN 'violence' THEN 'violence' WHEN 'violance' THEN 'violence'
      WHEN 'medication error' THEN 'medication error' WHEN 'medicaton eror' THEN 'medication error'
      WHEN 'fall' THEN 'fall' WHEN 'fal' THEN 'fall'
      WHEN 'wrong patient' THEN 'wrong patient' WHEN 'wrong pat.' THEN 'wrong patient'
      WHEN 'documentation error' THEN 'documentation error' WHEN 'documantation' THEN 'documentation error'
      WHEN 'delay' THEN 'delay' WHEN 'dely' THEN 'delay'
      WHEN 'infection control' THEN 'infection control' WHEN 'infecton ctrl' THEN 'infection control'
      WHEN 'near miss' THEN 'near miss' WHEN 'nearmiss' THEN 'near miss'
      WHEN 'other' THEN 'other' WHEN 'othre' THEN 'other'
    END AS category,
    CASE WHEN t.category IS NULL THEN 'missing'
         WHEN t.cat_t NOT IN ('equipment failure', 'violence', 'medication error', 'fall', 'wrong patient',
                              'documentation error', 'delay', 'infection control', 'near miss', 'other')
           THEN 'non-standard' END AS category_flag,
    CASE WHEN t.sev_t = 'low' THEN 'low'
         WHEN t.sev_t IN ('medium', 'med') THEN 'medium'
         WHEN t.sev_t IN ('high', 'h') THEN 'high'
         WHEN t.sev_t = 'critical' THEN 'critical' END AS severity,
    CASE WHEN t.severity IS NULL OR t.sev_t IN ('', '??') THEN 'missing'
         WHEN t.sev_t NOT IN ('low', 'medium', 'high', 'critical') THEN 'non-standard' END AS severity_flag,
    CASE WHEN lower(t.description) LIKE '%wrong dose administered%' THEN 'medication error'
         WHEN lower(t.description) LIKE '%equipment alarm ignored%' THEN 'equipment failure'
         WHEN lower(t.description) LIKE '%aggressive visitor%' THEN 'violence'
         WHEN lower(t.description) LIKE '%patient nearly fell%' THEN 'fall'
         WHEN lower(t.description) LIKE '%delay%' THEN 'delay'
         WHEN lower(t.description) LIKE '%documentation missing%' THEN 'documentation error'
         WHEN lower(t.description) LIKE '%infection control%' THEN 'infection control' END AS category_reclassified,
    coalesce(lower(t.description) LIKE '%no harm%', false) AS no_harm,
    t.description
  FROM ts_parsed t
  LEFT JOIN mrn_lookup ml
    ON t.patient_id IS NULL
   AND ml.mrn_v2 = lpad(regexp_replace(t.patient_key_raw, '[^0-9]', '', 'g'), 10, '0')
  LEFT JOIN loc_lookup ll ON t.location_id IS NULL AND ll.location_code = t.location_raw
),
dup_pairs AS (
  SELECT a.incident_id AS incident_a, b.incident_id AS incident_b,
    CAST((CASE WHEN a.location_id = b.location_id THEN 1 ELSE 0 END)
       + (CASE WHEN a.category = b.category THEN 1 ELSE 0 END)
       + (CASE WHEN abs(date_diff('day', CAST(a.event_ts AS DATE), CAST(b.event_ts AS DATE))) <= 1 THEN 1 ELSE 0 END)
      AS INTEGER) AS match_score
  FROM inc_base a JOIN inc_base b ON a.patient_id = b.patient_id AND a.incident_id < b.incident_id
),
dup_best AS (
  SELECT incident_a, incident_b FROM (
    SELECT incident_a, incident_b,
           row_number() OVER (PARTITION BY incident_a ORDER BY match_score DESC, incident_b) AS rn
    FROM dup_pairs WHERE match_score >= 2) WHERE rn = 1
),
inc AS (
  SELECT b.incident_id, b.event_ts, b.event_ts_flag, b.reported_ts, b.reported_ts_flag, b.delay_days,
         b.patient_id, b.location_id, b.staff_id, b.category, b.category_flag, b.severity, b.severity_flag,
         b.category_reclassified,
         d.incident_b IS NOT NULL AS suspected_duplicate,
         d.incident_b AS duplicate_of_incident_id
  FROM inc_base b LEFT JOIN dup_best d ON d.incident_a = b.incident_id
),
act_dates AS (
  SELECT action_id, incident_id, assigned_staff_id AS staff_id, due_date AS due_raw, completed_on AS done_raw,
         status AS status_raw,
         CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(due_date AS DATE) END AS due_d,
         CASE WHEN regexp_full_match(completed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(completed_on AS DATE) END AS done_d
  FROM ra
),
act_status AS (
  SELECT *,
    CASE WHEN done_d IS NOT NULL OR status_raw = 'done' THEN 'done'
         WHEN status_raw IN ('wip', 'open') THEN 'pending'
         ELSE 'unknown' END AS status
  FROM act_dates
),
act AS (
  SELECT action_id, incident_id, staff_id,
    due_d AS due_date,
    CASE WHEN due_d IS NOT NULL THEN NULL
         WHEN due_raw IS NULL OR trim(due_raw, ' ') IN ('', 'n/a') THEN 'missing' ELSE 'unparsable' END AS due_date_flag,
    done_d AS completed_date,
    CASE WHEN done_d IS NOT NULL THEN NULL
         WHEN done_raw IS NULL OR trim(done_raw, ' ') IN ('', 'n/a') THEN 'missing' ELSE 'unparsable' END AS completed_date_flag,
    status,
    CASE status
      WHEN 'done' THEN CASE WHEN due_d IS NULL OR done_d IS NULL THEN 'indeterminate'
                            WHEN done_d <= due_d THEN 'on_time' ELSE 'late_completed' END
      WHEN 'pending' THEN CASE WHEN due_d IS NULL THEN 'indeterminate'
                               WHEN due_d < DATE '{AS_OF}' THEN 'overdue' ELSE 'on_time' END
      ELSE 'indeterminate' END AS overdue_status,
    incident_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_incidents r WHERE r.incident_id = act_status.incident_id) AS orphan_flag
  FROM act_status
),
dept_staff AS (SELECT staff_id, department FROM staff WHERE department IS NOT NULL)
