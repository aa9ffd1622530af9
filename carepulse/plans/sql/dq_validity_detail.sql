WITH e AS (SELECT *, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS encounter_id FROM encounters)
SELECT 'Negative cost values' AS check_name, encounter_id, start_time, stop_time, base_encounter_cost, total_claim_cost, payer_coverage
FROM e WHERE base_encounter_cost < 0 OR total_claim_cost < 0 OR payer_coverage < 0
UNION ALL
SELECT 'Payer coverage exceeds total claim cost', encounter_id, start_time, stop_time, base_encounter_cost, total_claim_cost, payer_coverage
FROM e WHERE payer_coverage > total_claim_cost
UNION ALL
SELECT 'Encounter stop precedes start', encounter_id, start_time, stop_time, base_encounter_cost, total_claim_cost, payer_coverage
FROM e WHERE stop_time < start_time
