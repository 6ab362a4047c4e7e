, open_places AS (
  SELECT r.location_raw, count(DISTINCT r.incident_id) AS incident_count
  FROM ri r JOIN inc_base i USING (incident_id)
  WHERE i.location_id IS NULL AND r.location_raw IS NOT NULL
  GROUP BY r.location_raw
),
typed AS (
  SELECT *, regexp_replace(lower(location_raw), '[^\p{L}0-9]', '', 'g') AS t FROM open_places
),
known AS (
  SELECT regexp_replace(lower(location_code), '[^\p{L}0-9]', '', 'g') AS k, min(location_id) AS location_id
  FROM locations WHERE location_code IS NOT NULL GROUP BY k
),
compared AS (
  SELECT t, location_id, len(list_intersect(a, b)) / len(list_distinct(a || b)) AS similarity
  FROM (
    SELECT t, location_id,
      list_distinct([substring('  ' || t || ' ', i, 3) FOR i IN range(1, length(t) + 2)]) AS a,
      list_distinct([substring('  ' || k || ' ', i, 3) FOR i IN range(1, length(k) + 2)]) AS b
    FROM (SELECT DISTINCT t FROM typed WHERE t <> '') CROSS JOIN (SELECT * FROM known WHERE k <> '')
  )
),
best AS (
  SELECT t, similarity, count(*) AS ties, min(location_id) AS location_id
  FROM compared WHERE similarity >= 0.5 GROUP BY t, similarity
  QUALIFY row_number() OVER (PARTITION BY t ORDER BY similarity DESC) = 1
)
SELECT location_raw, incident_count, b.location_id, b.similarity
FROM typed LEFT JOIN (SELECT * FROM best WHERE ties = 1) b USING (t)
