WITH grouped AS (
    SELECT CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS encounter_month,
           CAST(count(*) AS BIGINT) AS encounter_count,
           CAST(count(DISTINCT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END) AS BIGINT) AS distinct_patient_count
    FROM encounters WHERE start_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2021-01-01 00:00:00+00'
    GROUP BY 1
)
SELECT *, CAST(encounter_count - lag(encounter_count) OVER (ORDER BY encounter_month NULLS LAST) AS BIGINT) AS encounter_change_from_prior_month
FROM grouped
ORDER BY encounter_month NULLS LAST
