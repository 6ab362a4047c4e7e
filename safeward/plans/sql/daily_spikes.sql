, days AS (
  SELECT CAST(event_ts AS DATE) AS incident_date, count(*) AS incident_count
  FROM inc_base WHERE event_ts IS NOT NULL GROUP BY 1
), thr AS (
  SELECT round(quantile_cont(incident_count, 0.95), 6) AS p95,
         (20 * sum(incident_count) + count(*)) // (2 * count(*)) / 10.0 AS avg_daily
  FROM days
)
SELECT d.incident_date, CAST(d.incident_count AS BIGINT) AS incident_count,
       CAST(t.avg_daily AS DOUBLE) AS avg_daily, CAST(t.p95 AS DOUBLE) AS p95
FROM days d, thr t WHERE d.incident_count > t.p95
ORDER BY d.incident_count DESC, d.incident_date
