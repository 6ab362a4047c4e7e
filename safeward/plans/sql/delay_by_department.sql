SELECT d.department, CAST(count(*) AS BIGINT) AS incidents,
  CAST((20 * sum(delay_days) + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS mean_delay,
  CAST(round(quantile_cont(delay_days, 0.5), 6) AS DOUBLE) AS median_delay,
  CAST(round(quantile_cont(delay_days, 0.9), 6) AS DOUBLE) AS p90_delay,
  CAST(max(delay_days) AS INTEGER) AS max_delay
FROM inc_base i JOIN dept_staff d ON d.staff_id = i.staff_id
WHERE delay_days IS NOT NULL GROUP BY d.department ORDER BY d.department
