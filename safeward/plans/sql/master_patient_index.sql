, pat_edges AS (
  SELECT a.patient_id AS src, b.patient_id AS dst FROM pv2 a JOIN pv2 b
    ON a.patient_id <> b.patient_id
   AND ((a.person_id IS NOT NULL AND a.person_id = b.person_id)
        OR (a.mrn_v2 IS NOT NULL AND a.mrn_v2 <> '' AND a.mrn_v2 = b.mrn_v2))
), reach(node, comp) AS MATERIALIZED (
  WITH RECURSIVE r(node, comp) AS (
    SELECT patient_id, patient_id FROM pv2
    UNION
    SELECT e.dst, r.comp FROM r JOIN pat_edges e ON e.src = r.node
  )
  SELECT node, comp FROM r
), labels AS (
  SELECT node, min(comp) AS cluster_id FROM reach GROUP BY node
), registrations AS (
  SELECT patient_id, cluster_id, nullif(mrn_v2, '') AS mrn, nullif(trim(full_name, ' '), '') AS full_name,
    CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob, '%Y-%m-%d')
         WHEN regexp_full_match(dob, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(dob, '%Y/%m/%d')
         WHEN regexp_full_match(dob, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(dob, '%d.%m.%Y')
    END AS birth
  FROM labels JOIN pv2 ON patient_id = node LEFT JOIN persons USING (person_id)
)
SELECT cluster_id AS master_patient_id, count(*) AS registration_count,
  arg_min(mrn, patient_id) FILTER (mrn IS NOT NULL) AS mrn,
  arg_min(full_name, patient_id) FILTER (full_name IS NOT NULL) AS full_name,
  CAST(arg_min(birth, patient_id) FILTER (birth IS NOT NULL) AS DATE) AS birth_date
FROM registrations GROUP BY cluster_id
