SELECT 'patients_v2' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM pv2
UNION ALL SELECT 'incidents', CAST(count(*) AS BIGINT) FROM inc_base
UNION ALL SELECT 'actions', CAST(count(*) AS BIGINT) FROM act
