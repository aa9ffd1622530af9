WITH visits AS (
    SELECT translate(lower(trim(patient_id)), '{}-', '') AS patient, start_time, total_claim_cost,
        translate(lower(trim(organization_id)), '{}-', '') AS organization
    FROM encounters
    WHERE start_time IS NOT NULL AND regexp_full_match(translate(lower(trim(patient_id)), '{}-', ''), '[0-9a-f]{32}')
), opened AS (
    SELECT *, coalesce(epoch_us(start_time) - epoch_us(lag(start_time) OVER (PARTITION BY patient ORDER BY start_time)) > 30 * 86400000000, true) AS opens
    FROM visits
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY patient ORDER BY start_time) AS episode
    FROM opened
)
SELECT regexp_replace(patient, '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') AS patient_id, episode::BIGINT AS episode_number,
    min(start_time) AS first_start_time, max(start_time) AS last_start_time, count(*) AS encounter_count,
    count(DISTINCT organization) AS organization_count, sum(total_claim_cost)::DECIMAL(38,2) AS total_claim_cost
FROM numbered
GROUP BY patient, episode
