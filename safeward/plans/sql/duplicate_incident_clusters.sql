, dup_edges AS (
  SELECT incident_a AS src, incident_b AS dst FROM dup_pairs WHERE match_score >= 2
  UNION SELECT incident_b, incident_a FROM dup_pairs WHERE match_score >= 2
), reach(node, comp) AS MATERIALIZED (
  WITH RECURSIVE r(node, comp) AS (
    SELECT src, src FROM dup_edges
    UNION
    SELECT e.dst, r.comp FROM r JOIN dup_edges e ON e.src = r.node
  )
  SELECT node, comp FROM r
), labels AS (
  SELECT node, min(comp) AS cluster_id FROM reach GROUP BY node
)
SELECT node AS incident_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM labels
