, cov AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE incident_id IN (SELECT incident_id FROM act WHERE incident_id IS NOT NULL)) AS w
  FROM inc_base WHERE severity IN ('high', 'critical')
)
SELECT CAST(total AS BIGINT) AS total_high_critical, CAST(w AS BIGINT) AS with_action_count,
       CAST(CASE WHEN total > 0 THEN (2000 * w + total) // (2 * total) / 10.0 END AS DOUBLE) AS with_action_pct
FROM cov
