, described AS (
  SELECT i.incident_id, i.category, i.category_reclassified IS NULL AS is_new,
    regexp_extract_all(lower(r.description), '[\p{L}0-9]+') AS w
  FROM inc i JOIN (SELECT DISTINCT incident_id, description FROM raw_incidents) r USING (incident_id)
  WHERE r.description IS NOT NULL
),
phrases AS (
  SELECT DISTINCT incident_id, category, is_new, array_to_string(w[i:i + k - 1], ' ') AS phrase
  FROM described, range(1, 4) sizes(k), LATERAL (SELECT unnest(range(1, len(w) - k + 2)) AS i)
),
counted AS (
  SELECT phrase, category, count(*) AS n FROM phrases WHERE category IS NOT NULL GROUP BY phrase, category
),
totals AS (
  SELECT phrase, sum(n) AS incident_count, max(n) AS top, arg_max(category, n) AS category
  FROM counted GROUP BY phrase
)
SELECT phrase, t.category, CAST(incident_count AS BIGINT) AS incident_count, top / incident_count AS confidence,
  (SELECT count(*) FROM phrases p WHERE p.phrase = t.phrase AND p.is_new) AS new_incidents
FROM totals t
WHERE incident_count >= 10 AND 10 * top >= 8 * incident_count
  AND 1000 * incident_count >= (SELECT count(*) FROM described WHERE category IS NOT NULL)
