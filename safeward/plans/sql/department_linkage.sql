SELECT CAST(count(d.staff_id) AS BIGINT) AS linked_to_department, CAST(count(*) AS BIGINT) AS total_incidents,
       CAST(CASE WHEN count(*) > 0 THEN (2000 * count(d.staff_id) + count(*)) // (2 * count(*)) / 10.0 END AS DOUBLE) AS linked_pct
FROM inc_base i LEFT JOIN dept_staff d ON d.staff_id = i.staff_id
