WITH grouped AS (
    SELECT CAST(year(start_time AT TIME ZONE 'UTC') AS INTEGER) AS encounter_year,
           CAST(count(*) AS BIGINT) AS encounter_count,
           CAST(count(DISTINCT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END) AS BIGINT) AS distinct_patient_count,
           CAST(sum(total_claim_cost) AS DECIMAL(38,2)) AS total_claim_cost
    FROM encounters
    GROUP BY 1
)
SELECT encounter_year, encounter_count, distinct_patient_count, total_claim_cost,
       CAST(encounter_count - lag(encounter_count) OVER (ORDER BY encounter_year NULLS LAST) AS BIGINT) AS encounter_change_from_prior_year
FROM grouped
ORDER BY encounter_year NULLS LAST
