SELECT patient_id, CAST(count(*) AS BIGINT) AS incident_count,
  min(CAST(event_ts AS DATE)) AS first_event_date, max(CAST(event_ts AS DATE)) AS last_event_date,
  CAST(count(DISTINCT category) AS BIGINT) AS distinct_categories,
  CAST(count(*) FILTER (WHERE suspected_duplicate) AS BIGINT) AS suspected_duplicates
FROM inc WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) >= 5
ORDER BY incident_count DESC, patient_id
