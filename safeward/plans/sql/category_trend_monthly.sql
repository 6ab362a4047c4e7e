SELECT CAST(date_trunc('month', event_ts) AS DATE) AS event_month, category, CAST(count(*) AS BIGINT) AS incident_count,
  CAST((2000 * count(*) + sum(count(*)) OVER (PARTITION BY date_trunc('month', event_ts)))
       // (2 * sum(count(*)) OVER (PARTITION BY date_trunc('month', event_ts))) / 10.0 AS DOUBLE) AS month_pct
FROM inc_base WHERE event_ts IS NOT NULL GROUP BY date_trunc('month', event_ts), category
