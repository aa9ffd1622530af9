SELECT 'Duplicate encounter IDs' AS check_name, CAST(count(*) AS BIGINT) AS issue_count
FROM (SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM encounters GROUP BY 1 HAVING count(*) > 1) d
