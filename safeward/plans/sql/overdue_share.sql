SELECT overdue_status, CAST(count(*) AS BIGINT) AS action_count,
       CAST((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10.0 AS DOUBLE) AS percentage
FROM act GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
