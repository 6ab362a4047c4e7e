, dom AS (
  SELECT 'incidents' AS table_name, 'event_ts_flag' AS rule, count(event_ts_flag) AS n, count(*) FILTER (WHERE event_ts_flag NOT IN ('missing', 'unparsable')) AS v FROM inc_base
  UNION ALL
  SELECT 'incidents' AS table_name, 'reported_ts_flag' AS rule, count(reported_ts_flag) AS n, count(*) FILTER (WHERE reported_ts_flag NOT IN ('missing', 'unparsable')) AS v FROM inc_base
  UNION ALL
  SELECT 'incidents' AS table_name, 'category_flag' AS rule, count(category_flag) AS n, count(*) FILTER (WHERE category_flag NOT IN ('missing', 'non-standard')) AS v FROM inc_base
  UNION ALL
  SELECT 'incidents' AS table_name, 'severity_flag' AS rule, count(severity_flag) AS n, count(*) FILTER (WHERE severity_flag NOT IN ('missing', 'non-standard')) AS v FROM inc_base
  UNION ALL
  SELECT 'incidents' AS table_name, 'category' AS rule, count(category) AS n, count(*) FILTER (WHERE category NOT IN ('equipment failure', 'violence', 'medication error', 'fall', 'wrong patient', 'documentation error', 'delay', 'infection control', 'near miss', 'other')) AS v FROM inc_base
  UNION ALL
  SELECT 'incidents' AS table_name, 'severity' AS rule, count(severity) AS n, count(*) FILTER (WHERE severity NOT IN ('low', 'medium', 'high', 'critical')) AS v FROM inc_base
  UNION ALL
  SELECT 'actions' AS table_name, 'due_date_flag' AS rule, count(due_date_flag) AS n, count(*) FILTER (WHERE due_date_flag NOT IN ('missing', 'unparsable')) AS v FROM act
  UNION ALL
  SELECT 'actions' AS table_name, 'completed_date_flag' AS rule, count(completed_date_flag) AS n, count(*) FILTER (WHERE completed_date_flag NOT IN ('missing', 'unparsable')) AS v FROM act
  UNION ALL
  SELECT 'actions' AS table_name, 'status' AS rule, count(status) AS n, count(*) FILTER (WHERE status NOT IN ('done', 'pending', 'unknown')) AS v FROM act
  UNION ALL
  SELECT 'actions' AS table_name, 'overdue_status' AS rule, count(overdue_status) AS n, count(*) FILTER (WHERE overdue_status NOT IN ('on_time', 'late_completed', 'overdue', 'indeterminate')) AS v FROM act
)
SELECT table_name, rule, CAST(n AS BIGINT) AS rows_checked, CAST(v AS BIGINT) AS violations FROM dom
