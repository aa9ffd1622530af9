WITH courses AS (
    SELECT translate(lower(trim(patient_id)), '{}-', '') AS patient, code, start_time, stop_time
    FROM medications
    WHERE code IS NOT NULL AND start_time IS NOT NULL AND (stop_time IS NULL OR stop_time > start_time)
        AND regexp_full_match(translate(lower(trim(patient_id)), '{}-', ''), '[0-9a-f]{32}')
), moments AS (
    SELECT a.patient, a.start_time, count(DISTINCT b.code) AS active
    FROM (SELECT DISTINCT patient, start_time FROM courses) a
    JOIN courses b ON a.patient = b.patient AND b.start_time <= a.start_time AND (b.stop_time IS NULL OR b.stop_time > a.start_time)
    GROUP BY a.patient, a.start_time
), peaks AS (
    SELECT patient, active, start_time
    FROM moments
    QUALIFY row_number() OVER (PARTITION BY patient ORDER BY active DESC, start_time) = 1
)
SELECT regexp_replace(patient, '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') AS patient_id,
    (SELECT count(*) FROM courses c WHERE c.patient = peaks.patient) AS course_count,
    active AS peak_medication_count, start_time AS peak_start_time
FROM peaks
