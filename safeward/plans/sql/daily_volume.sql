SELECT CAST(event_ts AS DATE) AS incident_date, CAST(count(*) AS BIGINT) AS incident_count
FROM inc_base WHERE event_ts IS NOT NULL GROUP BY 1 ORDER BY 1
