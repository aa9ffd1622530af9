WITH base AS (
    SELECT
        CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS encounter_id,
        start_time,
        stop_time,
        CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS encounter_month,
        CAST(year(start_time AT TIME ZONE 'UTC') AS INTEGER) AS encounter_year,
        encounter_class,
        description AS encounter_description,
        CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END AS patient_id,
        CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(organization_id)) END AS organization_id,
        CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(payer_id)) END AS payer_id,
        base_encounter_cost,
        total_claim_cost,
        payer_coverage,
        CAST(total_claim_cost - coalesce(payer_coverage, 0) AS DECIMAL(15,2)) AS patient_responsibility,
        CAST(CASE WHEN total_claim_cost = 0 THEN NULL
                  ELSE CAST(payer_coverage AS DOUBLE) / CAST(total_claim_cost AS DOUBLE) END AS DECIMAL(31,17)) AS payer_coverage_rate,
        CAST((epoch_us(stop_time) - epoch_us(start_time)) / 3600000000.0 AS DECIMAL(31,11)) AS encounter_duration_hours
    FROM encounters
),
pat AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS pkey, gender, race, ethnicity, birthdate FROM patients
),
org AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS okey, name, city, state FROM organizations
),
pay AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS ykey, name FROM payers
),
analysis AS (
    SELECT
        b.encounter_id, b.start_time, b.stop_time, b.encounter_month, b.encounter_year,
        b.encounter_class, b.encounter_description, b.patient_id,
        p.gender AS patient_gender, p.race AS patient_race, p.ethnicity AS patient_ethnicity,
        CASE WHEN p.birthdate IS NULL OR b.start_time IS NULL THEN NULL ELSE
            CAST(year(age(CAST(b.start_time AT TIME ZONE 'UTC' AS DATE), p.birthdate)) AS INTEGER) END AS patient_age_at_encounter,
        b.organization_id,
        coalesce(o.name, 'Unmatched organization') AS organization_name,
        o.city AS organization_city, o.state AS organization_state,
        b.payer_id,
        coalesce(y.name, 'No matched payer') AS payer_name,
        b.base_encounter_cost, b.total_claim_cost, b.payer_coverage,
        b.patient_responsibility, b.payer_coverage_rate, b.encounter_duration_hours,
        p.pkey IS NOT NULL AS patient_matched,
        o.okey IS NOT NULL AS organization_matched,
        y.ykey IS NOT NULL AS payer_matched
    FROM base b
    LEFT JOIN pat p ON b.patient_id = p.pkey
    LEFT JOIN org o ON b.organization_id = o.okey
    LEFT JOIN pay y ON b.payer_id = y.ykey
)
SELECT * FROM analysis
