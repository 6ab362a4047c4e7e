, r AS (SELECT count(*) AS total, count(*) FILTER (WHERE orphan_flag) AS n FROM act)
SELECT CAST(total AS BIGINT) AS total_actions, CAST(n AS BIGINT) AS orphan_count,
       CAST(CASE WHEN total > 0 THEN (2000 * n + total) // (2 * total) / 10.0 END AS DOUBLE) AS orphan_pct
FROM r
