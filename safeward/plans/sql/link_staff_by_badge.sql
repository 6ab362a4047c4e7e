, badges AS (
  SELECT ltrim(regexp_replace(staff_key, '[^0-9]', '', 'g'), '0') AS badge, min(staff_id) AS sid
  FROM staff GROUP BY 1 HAVING badge <> ''
), records AS (
  SELECT 'incident' AS record_type, incident_id AS record_id, staff_id, reported_by_raw AS typed FROM ri
  UNION ALL SELECT 'action', action_id, assigned_staff_id, assigned_to_raw FROM ra
)
SELECT record_type, record_id, coalesce(staff_id, sid) AS staff_id,
       CASE WHEN staff_id IS NOT NULL THEN 'id' WHEN sid IS NOT NULL THEN 'badge' END AS link_basis
FROM records LEFT JOIN badges ON badge = ltrim(regexp_replace(typed, '[^0-9]', '', 'g'), '0')
