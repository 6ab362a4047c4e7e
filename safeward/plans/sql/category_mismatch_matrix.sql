SELECT category, category_reclassified, CAST(count(*) AS BIGINT) AS incident_count,
  CASE WHEN category IS NOT NULL AND category_reclassified IS NOT NULL THEN category = category_reclassified END AS agrees
FROM inc_base GROUP BY 1, 2
