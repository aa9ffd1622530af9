WITH visits AS (
    SELECT translate(lower(trim(patient_id)), '{}-', '') AS patient, (start_time AT TIME ZONE 'UTC')::DATE AS day, total_claim_cost FROM encounters
), days AS (
    SELECT unnest(generate_series(date_trunc('year', min(day)), date_trunc('year', max(day)) + INTERVAL 1 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
    FROM visits
), births AS (
    SELECT birthdate, deathdate, count(*) AS people FROM patients WHERE birthdate IS NOT NULL GROUP BY ALL
), lived AS (
    SELECT year(day) AS year, least(date_sub('year', birthdate, day) // 10, 9) AS band, sum(people) AS person_days
    FROM days JOIN births ON day >= birthdate AND (deathdate IS NULL OR day <= deathdate)
    GROUP BY ALL
), used AS (
    SELECT year(day) AS year, least(date_sub('year', birthdate, day) // 10, 9) AS band, count(*) AS n, sum(total_claim_cost) AS cost
    FROM visits JOIN patients ON patient = translate(lower(trim(id)), '{}-', '') AND day >= birthdate AND (deathdate IS NULL OR day <= deathdate)
    GROUP BY ALL
)
SELECT year::INTEGER AS encounter_year, CASE WHEN band = 9 THEN '90+' ELSE (band * 10) || '-' || (band * 10 + 9) END AS age_band,
    person_days::BIGINT AS person_days, coalesce(n, 0) AS encounter_count, coalesce(cost, 0)::DECIMAL(38,2) AS total_claim_cost,
    coalesce(n, 0) * 365250 / person_days AS encounters_per_1000_person_years, coalesce(cost, 0)::DOUBLE * 365.25 / person_days AS claim_cost_per_person_year
FROM lived LEFT JOIN used USING (year, band)
