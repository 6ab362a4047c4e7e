SELECT incident_id, suspected_duplicate, duplicate_of_incident_id FROM inc
