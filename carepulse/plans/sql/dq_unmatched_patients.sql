SELECT 'Unmatched patient IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM encounters e
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(p.id)) END = CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(e.patient_id)) END)
