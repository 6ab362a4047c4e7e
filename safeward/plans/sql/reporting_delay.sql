SELECT incident_id, delay_days FROM inc_base
