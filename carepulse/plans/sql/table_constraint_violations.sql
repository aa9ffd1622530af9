SELECT table_name, column_name, rule, violation_count FROM (
SELECT 0 AS o, 'patients' AS table_name, 'id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violation_count FROM patients
UNION ALL
SELECT 1 AS o, 'patients' AS table_name, 'birthdate' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE birthdate IS NULL) AS BIGINT) AS violation_count FROM patients
UNION ALL
SELECT 2, 'patients', 'id', 'uuid_format', CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM patients
UNION ALL
SELECT 3, 'patients', 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM (SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM patients WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
UNION ALL
SELECT 4 AS o, 'organizations' AS table_name, 'id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violation_count FROM organizations
UNION ALL
SELECT 5 AS o, 'organizations' AS table_name, 'name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violation_count FROM organizations
UNION ALL
SELECT 6, 'organizations', 'id', 'uuid_format', CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM organizations
UNION ALL
SELECT 7, 'organizations', 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM (SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM organizations WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
UNION ALL
SELECT 8 AS o, 'payers' AS table_name, 'id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violation_count FROM payers
UNION ALL
SELECT 9 AS o, 'payers' AS table_name, 'name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violation_count FROM payers
UNION ALL
SELECT 10, 'payers', 'id', 'uuid_format', CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM payers
UNION ALL
SELECT 11, 'payers', 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM (SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM payers WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
UNION ALL
SELECT 12 AS o, 'encounters' AS table_name, 'id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violation_count FROM encounters
UNION ALL
SELECT 13 AS o, 'encounters' AS table_name, 'start_time' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE start_time IS NULL) AS BIGINT) AS violation_count FROM encounters
UNION ALL
SELECT 14 AS o, 'encounters' AS table_name, 'patient_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violation_count FROM encounters
UNION ALL
SELECT 15, 'encounters', 'id', 'uuid_format', CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM encounters
UNION ALL
SELECT 16, 'encounters', 'patient_id', 'uuid_format', CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM encounters
UNION ALL
SELECT 17, 'encounters', 'organization_id', 'uuid_format', CAST(count(*) FILTER (WHERE organization_id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM encounters
UNION ALL
SELECT 18, 'encounters', 'provider_id', 'uuid_format', CAST(count(*) FILTER (WHERE provider_id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(provider_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM encounters
UNION ALL
SELECT 19, 'encounters', 'payer_id', 'uuid_format', CAST(count(*) FILTER (WHERE payer_id IS NOT NULL AND NOT regexp_full_match(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}')) AS BIGINT) FROM encounters
UNION ALL
SELECT 20, 'encounters', 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM (SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM encounters WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
) t ORDER BY o
