SELECT action_id, due_date, due_date_flag, completed_date, completed_date_flag FROM act
