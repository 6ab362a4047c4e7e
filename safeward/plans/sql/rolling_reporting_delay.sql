, delays AS (SELECT CAST(event_ts AS DATE) AS event_date, delay_days FROM inc WHERE delay_days IS NOT NULL)
SELECT d.event_date, count(*) AS delays, quantile_disc(o.delay_days, 0.5) AS p50, quantile_disc(o.delay_days, 0.9) AS p90
FROM (SELECT DISTINCT event_date FROM delays) d
JOIN delays o ON o.event_date BETWEEN d.event_date - 89 AND d.event_date
GROUP BY d.event_date
