SELECT d.department, CAST(count(*) AS BIGINT) AS completed,
  CAST((2000 * count(*) FILTER (WHERE completed_date <= due_date) + count(*)) // (2 * count(*)) / 10.0 AS DOUBLE) AS on_time_pct,
  CAST(CASE WHEN count(*) FILTER (WHERE completed_date > due_date) > 0 THEN
    (20 * sum(date_diff('day', due_date, completed_date)) FILTER (WHERE completed_date > due_date)
     + count(*) FILTER (WHERE completed_date > due_date))
    // (2 * count(*) FILTER (WHERE completed_date > due_date)) / 10.0 END AS DOUBLE) AS mean_days_late
FROM act a JOIN dept_staff d ON d.staff_id = a.staff_id
WHERE status = 'done' AND due_date IS NOT NULL AND completed_date IS NOT NULL
GROUP BY d.department ORDER BY d.department
