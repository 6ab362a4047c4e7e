SELECT incident_id, severity, severity_flag FROM inc_base
