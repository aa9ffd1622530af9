WITH e AS (
    SELECT *, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END AS pkey_e FROM encounters
),
pat AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS pkey, gender, race, ethnicity, birthdate FROM patients
),
joined AS (
    SELECT e.*, p.gender AS patient_gender, p.race AS patient_race, p.ethnicity AS patient_ethnicity,
           CASE WHEN p.birthdate IS NULL OR e.start_time IS NULL THEN NULL ELSE
               CAST(year(age(CAST(e.start_time AT TIME ZONE 'UTC' AS DATE), p.birthdate)) AS INTEGER) END AS age
    FROM e LEFT JOIN pat p ON e.pkey_e = p.pkey
),
agg AS (
    SELECT patient_gender, patient_race, patient_ethnicity, count(*) AS n,
           count(DISTINCT pkey_e) AS patients, sum(total_claim_cost) AS total
    FROM joined GROUP BY 1, 2, 3
)
SELECT patient_gender, patient_race, patient_ethnicity,
       CAST(n AS BIGINT) AS encounter_count, CAST(patients AS BIGINT) AS distinct_patient_count,
       CAST(CAST(CASE WHEN (CAST(sum(n) OVER () AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(n AS HUGEINT) * 10000) * sign(CAST(sum(n) OVER () AS HUGEINT)) * ((2 * abs(CAST(n AS HUGEINT) * 10000) + abs(CAST(sum(n) OVER () AS HUGEINT))) // (2 * abs(CAST(sum(n) OVER () AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS encounter_percent,
       CAST(total AS DECIMAL(38,2)) AS total_claim_cost
FROM agg
ORDER BY encounter_count DESC, patient_gender NULLS LAST, patient_race NULLS LAST, patient_ethnicity NULLS LAST
