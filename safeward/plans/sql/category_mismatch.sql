, r AS (SELECT count(*) AS total, count(*) FILTER (WHERE category <> category_reclassified) AS n FROM inc_base)
SELECT CAST(n AS BIGINT) AS category_mismatch_count, CAST(total AS BIGINT) AS total_incident,
       CAST(CASE WHEN total > 0 THEN (2000 * n + total) // (2 * total) / 10.0 END AS DOUBLE) AS mismatch_pct
FROM r
