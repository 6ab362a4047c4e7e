, weeks AS (
  SELECT CAST(weekofyear(event_ts) AS INTEGER) AS week_number, count(*) AS incident_count
  FROM inc_base WHERE event_ts IS NOT NULL GROUP BY 1
), thr AS (
  SELECT round(CAST(round(quantile_cont(incident_count, 0.95), 6) AS DECIMAL(24, 6)), 1) AS p95,
         (20 * sum(incident_count) + count(*)) // (2 * count(*)) / 10.0 AS avg_weekly
  FROM weeks
)
SELECT w.week_number, CAST(w.incident_count AS BIGINT) AS incident_count,
       CAST(t.avg_weekly AS DOUBLE) AS avg_weekly, CAST(t.p95 AS DOUBLE) AS p95
FROM weeks w, thr t WHERE w.incident_count > t.p95
ORDER BY w.incident_count DESC, w.week_number
