, r AS (SELECT count(*) AS total, count(*) FILTER (WHERE patient_id IS NULL) AS n FROM inc_base)
SELECT CAST(total AS BIGINT) AS total_incidents, CAST(n AS BIGINT) AS missing_patient_ids,
       CAST(CASE WHEN total > 0 THEN (2000 * n + total) // (2 * total) / 10.0 END AS DOUBLE) AS missing_pct
FROM r
