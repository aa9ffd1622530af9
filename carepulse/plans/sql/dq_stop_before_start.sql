SELECT 'Encounter stop precedes start' AS check_name,
       CAST(count(*) FILTER (WHERE stop_time < start_time) AS BIGINT) AS issue_count
FROM encounters
