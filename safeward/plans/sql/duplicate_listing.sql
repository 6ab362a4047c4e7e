SELECT * FROM inc
WHERE suspected_duplicate OR incident_id IN (SELECT duplicate_of_incident_id FROM inc WHERE duplicate_of_incident_id IS NOT NULL)
ORDER BY patient_id NULLS LAST, incident_id
