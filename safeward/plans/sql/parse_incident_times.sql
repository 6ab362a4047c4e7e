SELECT incident_id, event_ts, event_ts_flag, reported_ts, reported_ts_flag FROM inc_base
