WITH checks AS (
(SELECT 'Duplicate encounter IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM (SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM encounters GROUP BY 1 HAVING count(*) > 1) d)
UNION ALL
(SELECT 'Missing encounter date or patient ID' AS check_name,
       CAST(count(*) FILTER (WHERE start_time IS NULL OR patient_id IS NULL) AS BIGINT) AS issue_count
FROM encounters)
UNION ALL
(SELECT 'Unmatched patient IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM encounters e
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(p.id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(p.id)) END = CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(e.patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(e.patient_id)) END))
UNION ALL
(SELECT 'Unmatched organization IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM encounters e
WHERE e.organization_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM organizations o WHERE CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(o.id)) END = CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(e.organization_id)) END))
UNION ALL
(SELECT 'Unmatched payer IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM encounters e
WHERE e.payer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payers y WHERE CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(y.id)) END = CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(e.payer_id)) END))
UNION ALL
(SELECT 'Negative cost values' AS check_name,
       CAST(count(*) FILTER (WHERE base_encounter_cost < 0 OR total_claim_cost < 0 OR payer_coverage < 0) AS BIGINT) AS issue_count
FROM encounters)
UNION ALL
(SELECT 'Payer coverage exceeds total claim cost' AS check_name,
       CAST(count(*) FILTER (WHERE payer_coverage > total_claim_cost) AS BIGINT) AS issue_count
FROM encounters)
UNION ALL
(SELECT 'Encounter stop precedes start' AS check_name,
       CAST(count(*) FILTER (WHERE stop_time < start_time) AS BIGINT) AS issue_count
FROM encounters)
)
SELECT check_name, issue_count, CASE WHEN issue_count = 0 THEN 'PASS' ELSE 'REVIEW' END AS status
FROM checks
ORDER BY issue_count DESC, check_name
