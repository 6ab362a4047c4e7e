SELECT incident_id, category, category_flag FROM inc_base
