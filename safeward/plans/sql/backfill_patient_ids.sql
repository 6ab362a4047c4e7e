SELECT incident_id, patient_id FROM inc_base
