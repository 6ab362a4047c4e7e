, cov AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE incident_id IN (SELECT incident_id FROM act WHERE incident_id IS NOT NULL)) AS w
  FROM inc_base
)
SELECT CAST(total AS BIGINT) AS total_incidents, CAST(w AS BIGINT) AS incidents_with_actions,
       CAST(total - w AS BIGINT) AS incidents_without_actions,
       CAST(CASE WHEN total > 0 THEN (2000 * w + total) // (2 * total) / 10.0 END AS DOUBLE) AS pct_with_actions
FROM cov
