, same AS (
  SELECT incident_a AS src, incident_b AS dst FROM dup_pairs WHERE match_score = 3
  UNION SELECT incident_b, incident_a FROM dup_pairs WHERE match_score = 3
), reach(node, comp) AS MATERIALIZED (
  WITH RECURSIVE r(node, comp) AS (
    SELECT incident_id, incident_id FROM inc_base
    UNION
    SELECT e.dst, r.comp FROM r JOIN same e ON e.src = r.node
  )
  SELECT node, comp FROM r
), survivors AS (
  SELECT node, max(comp) AS top FROM reach GROUP BY node
), counts AS (
  SELECT top, count(*) AS n FROM act JOIN survivors ON node = incident_id GROUP BY top
), merged AS (
  SELECT s.top AS incident_id, count(*) AS report_count,
    arg_max(event_ts, incident_id) FILTER (event_ts IS NOT NULL) AS event_ts,
    arg_max(reported_ts, incident_id) FILTER (reported_ts IS NOT NULL) AS reported_ts,
    arg_max(patient_id, incident_id) FILTER (patient_id IS NOT NULL) AS patient_id,
    arg_max(location_id, incident_id) FILTER (location_id IS NOT NULL) AS location_id,
    arg_max(staff_id, incident_id) FILTER (staff_id IS NOT NULL) AS staff_id,
    arg_max(category, incident_id) FILTER (category IS NOT NULL) AS category,
    arg_max(severity, incident_id) FILTER (severity IS NOT NULL) AS severity
  FROM inc_base JOIN survivors s ON s.node = incident_id GROUP BY s.top
)
SELECT merged.*, coalesce(n, 0) AS action_count FROM merged LEFT JOIN counts ON top = merged.incident_id
