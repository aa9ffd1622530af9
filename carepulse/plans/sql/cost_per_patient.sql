WITH agg AS (SELECT count(*) AS n, count(DISTINCT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END) AS patients, sum(total_claim_cost) AS total FROM encounters)
SELECT CAST(n AS BIGINT) AS encounter_count, CAST(patients AS BIGINT) AS distinct_patient_count,
       CAST(total AS DECIMAL(38,2)) AS total_claim_cost,
       CAST(CAST(CASE WHEN (CAST(patients AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((total) * 100 AS HUGEINT)) * sign(CAST(patients AS HUGEINT)) * ((2 * abs(CAST((total) * 100 AS HUGEINT)) + abs(CAST(patients AS HUGEINT))) // (2 * abs(CAST(patients AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS claim_cost_per_patient,
       CAST(CAST(CASE WHEN (CAST(patients AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(n AS HUGEINT) * 100) * sign(CAST(patients AS HUGEINT)) * ((2 * abs(CAST(n AS HUGEINT) * 100) + abs(CAST(patients AS HUGEINT))) // (2 * abs(CAST(patients AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS encounters_per_patient FROM agg
