SELECT incident_a AS incident_id, incident_b AS partner_incident_id, match_score
FROM dup_pairs WHERE match_score >= 2
QUALIFY row_number() OVER (PARTITION BY incident_a ORDER BY match_score DESC, incident_b) = 1
