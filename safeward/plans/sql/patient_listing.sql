SELECT patient_id, person_id, mrn_raw, mrn_norm, insurer_raw, insurance_model, ward_class, mrn_v2
FROM pv2 ORDER BY mrn_v2 NULLS LAST, patient_id
