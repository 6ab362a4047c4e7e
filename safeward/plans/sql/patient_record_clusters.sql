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
)
SELECT node AS patient_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM labels
