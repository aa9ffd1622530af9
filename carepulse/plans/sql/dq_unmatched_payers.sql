SELECT 'Unmatched payer IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM encounters e
WHERE e.payer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payers y WHERE CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(y.id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(y.id)) END = CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(e.payer_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(e.payer_id)) END)
