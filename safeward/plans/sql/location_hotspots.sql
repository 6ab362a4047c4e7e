, c AS (
  SELECT CAST(date_trunc('month', i.event_ts) AS DATE) AS event_month, i.location_id, l.location_code, count(*) AS n
  FROM inc_base i JOIN locations l ON l.location_id = i.location_id
  WHERE i.event_ts IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY event_month ORDER BY n DESC, location_id) AS rk FROM c
)
SELECT event_month, CAST(rk AS INTEGER) AS rank, location_id, location_code, CAST(n AS BIGINT) AS incident_count
FROM r WHERE rk <= 10 ORDER BY event_month, rank
