SELECT CAST(year(event_ts) AS INTEGER) AS year, CAST(weekofyear(event_ts) AS INTEGER) AS week_number,
       CAST(count(*) AS BIGINT) AS incident_count
FROM inc_base WHERE event_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
