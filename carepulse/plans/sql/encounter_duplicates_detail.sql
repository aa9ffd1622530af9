WITH e AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS encounter_id, id AS raw_id,
           row(start_time, stop_time, patient_id, organization_id, provider_id, payer_id, encounter_class, code,
               description, base_encounter_cost, total_claim_cost, payer_coverage, reason_code, reason_description) AS version
    FROM encounters
)
SELECT encounter_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT version) AS BIGINT) AS version_count,
       CAST(count(DISTINCT raw_id) AS BIGINT) AS spelling_count
FROM e GROUP BY 1 HAVING count(*) > 1
