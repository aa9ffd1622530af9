SELECT * FROM (
    SELECT 'encounters' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM encounters
    UNION ALL SELECT 'organizations', CAST(count(*) AS BIGINT) FROM organizations
    UNION ALL SELECT 'patients', CAST(count(*) AS BIGINT) FROM patients
    UNION ALL SELECT 'payers', CAST(count(*) AS BIGINT) FROM payers
) t ORDER BY table_name
