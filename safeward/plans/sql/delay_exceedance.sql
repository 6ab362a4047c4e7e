, d AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE delay_days > 15) AS a,
         count(*) FILTER (WHERE delay_days > 60) AS b, count(*) FILTER (WHERE delay_days > 180) AS c
  FROM inc_base WHERE delay_days IS NOT NULL
)
SELECT CAST(total AS BIGINT) AS total,
  CAST(CASE WHEN total > 0 THEN (2000 * a + total) // (2 * total) / 10.0 END AS DOUBLE) AS over_15_pct,
  CAST(CASE WHEN total > 0 THEN (2000 * b + total) // (2 * total) / 10.0 END AS DOUBLE) AS over_60_pct,
  CAST(CASE WHEN total > 0 THEN (2000 * c + total) // (2 * total) / 10.0 END AS DOUBLE) AS over_180_pct
FROM d
