SELECT category, CAST(count(*) AS BIGINT) AS incident_count,
       CAST((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10.0 AS DOUBLE) AS percentage
FROM inc_base GROUP BY category ORDER BY 2 DESC, 1 NULLS LAST
