SELECT incident_id, location_id FROM inc_base
