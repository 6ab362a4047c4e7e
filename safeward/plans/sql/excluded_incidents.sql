SELECT CAST(count(*) FILTER (WHERE event_ts IS NULL) AS BIGINT) AS excluded_incidents FROM inc_base
