SELECT 'Unmatched organization IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM encounters e
WHERE e.organization_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM organizations o WHERE CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(o.id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(o.id)) END = CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(e.organization_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(e.organization_id)) END)
