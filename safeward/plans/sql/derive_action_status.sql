SELECT action_id, status FROM act
