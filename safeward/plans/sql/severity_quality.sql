, q AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE severity_flag = 'missing') AS m,
         count(*) FILTER (WHERE severity_flag IS NULL) AS s, count(*) FILTER (WHERE severity_flag = 'non-standard') AS ns
  FROM inc_base
)
SELECT CAST(total AS BIGINT) AS total_incidents, CAST(m AS BIGINT) AS unknown_severity,
       CAST(s AS BIGINT) AS standard_severity, CAST(ns AS BIGINT) AS non_standard_severity,
       CAST(CASE WHEN total > 0 THEN (2000 * ns + total) // (2 * total) / 10.0 END AS DOUBLE) AS non_standard_pct
FROM q
