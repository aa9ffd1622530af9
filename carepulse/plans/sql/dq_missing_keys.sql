SELECT 'Missing encounter date or patient ID' AS check_name,
       CAST(count(*) FILTER (WHERE start_time IS NULL OR patient_id IS NULL) AS BIGINT) AS issue_count
FROM encounters
