SELECT action_id, overdue_status FROM act
