SELECT CAST(CASE WHEN count(delay_days) > 0 THEN (20 * sum(delay_days) + count(delay_days)) // (2 * count(delay_days)) / 10.0 END AS DOUBLE) AS mean_delay,
       CAST(round(quantile_cont(delay_days, 0.5), 6) AS DOUBLE) AS median_delay,
       CAST(min(delay_days) AS INTEGER) AS min_delay, CAST(max(delay_days) AS INTEGER) AS max_delay
FROM inc_base WHERE delay_days IS NOT NULL
