SELECT s.incident_id, count(m.incident_id) AS warnings,
  arg_max(m.incident_id, (m.event_ts, m.incident_id)) AS last_warning_id
FROM inc s LEFT JOIN inc m
  ON m.severity IN ('low', 'medium') AND m.location_id = s.location_id AND m.category = s.category
  AND m.event_ts < s.event_ts AND m.event_ts >= s.event_ts - INTERVAL 720 HOUR
WHERE s.severity IN ('high', 'critical') AND s.event_ts IS NOT NULL
  AND s.location_id IS NOT NULL AND s.category IS NOT NULL
GROUP BY s.incident_id
