WITH e AS (
    SELECT *, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(organization_id)) END AS okey_e, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END AS pkey_e, CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS encounter_month FROM encounters
),
org AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS okey, name, city, state FROM organizations
),
named AS (
    SELECT e.*, coalesce(o.name, 'Unmatched organization') AS organization_name,
           o.city AS organization_city, o.state AS organization_state
    FROM e LEFT JOIN org o ON e.okey_e = o.okey
)
SELECT organization_name, organization_city, organization_state, encounter_month,
       CAST(count(*) AS BIGINT) AS encounter_count,
       CAST(count(DISTINCT pkey_e) AS BIGINT) AS distinct_patient_count,
       CAST(sum(total_claim_cost) AS DECIMAL(38,2)) AS total_claim_cost
FROM named
GROUP BY 1, 2, 3, 4
ORDER BY organization_name NULLS LAST, organization_city NULLS LAST, organization_state NULLS LAST, encounter_month NULLS LAST
