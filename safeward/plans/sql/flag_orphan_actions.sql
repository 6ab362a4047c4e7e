SELECT action_id, incident_id, orphan_flag FROM act
