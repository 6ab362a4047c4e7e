SELECT incident_id, event_ts, event_ts_flag, reported_ts, reported_ts_flag, delay_days, patient_id, location_id,
       staff_id, category, category_flag, severity, severity_flag, category_reclassified
FROM inc_base
