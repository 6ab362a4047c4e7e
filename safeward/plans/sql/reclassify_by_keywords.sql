SELECT incident_id, category_reclassified FROM inc_base
