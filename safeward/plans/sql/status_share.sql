SELECT status, CAST(count(*) AS BIGINT) AS action,
       CAST((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100.0 AS DOUBLE) AS action_pct
FROM act GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
