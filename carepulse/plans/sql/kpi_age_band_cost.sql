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
banded AS (
    SELECT *, CASE WHEN age IS NULL THEN 'Unknown'
                   WHEN age < 0 THEN 'Invalid'
                   WHEN age >= 90 THEN '90+'
                   ELSE CAST((age // 10) * 10 AS VARCHAR) || '-' || CAST((age // 10) * 10 + 9 AS VARCHAR) END AS age_band,
              CASE WHEN age IS NULL THEN 12 WHEN age < 0 THEN 11 WHEN age >= 90 THEN 10 ELSE age // 10 + 1 END AS band_order
    FROM joined
),
agg AS (
    SELECT age_band, min(band_order) AS band_order, count(*) AS n, count(DISTINCT pkey_e) AS patients,
           sum(total_claim_cost) AS total, count(total_claim_cost) AS claims
    FROM banded GROUP BY 1
)
SELECT age_band, CAST(n AS BIGINT) AS encounter_count, CAST(patients AS BIGINT) AS distinct_patient_count,
       CAST(total AS DECIMAL(38,2)) AS total_claim_cost,
       CAST(CAST(CASE WHEN (CAST(claims AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((total) * 100 AS HUGEINT)) * sign(CAST(claims AS HUGEINT)) * ((2 * abs(CAST((total) * 100 AS HUGEINT)) + abs(CAST(claims AS HUGEINT))) // (2 * abs(CAST(claims AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS average_claim_cost
FROM agg
ORDER BY band_order
