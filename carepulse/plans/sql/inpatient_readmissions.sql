WITH stays AS (
    SELECT translate(lower(trim(id)), '{}-', '') AS id, translate(lower(trim(patient_id)), '{}-', '') AS patient, start_time, stop_time
    FROM encounters
    WHERE lower(trim(encounter_class)) = 'inpatient' AND stop_time >= start_time
), named AS (
    SELECT row_number() OVER () AS stay, *, regexp_replace(id, '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') AS encounter_id,
        regexp_replace(patient, '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') AS patient_id
    FROM stays
    WHERE regexp_full_match(id, '[0-9a-f]{32}') AND regexp_full_match(patient, '[0-9a-f]{32}')
), following AS (
    SELECT a.stay, min(b.start_time) AS next_admission_time
    FROM named a JOIN named b ON a.patient = b.patient AND a.id <> b.id AND b.start_time >= a.stop_time
    GROUP BY a.stay
)
SELECT encounter_id, patient_id, start_time, stop_time, next_admission_time,
    (epoch_us(next_admission_time) - epoch_us(stop_time)) / 86400000000.0 AS days_to_readmission,
    coalesce((epoch_us(next_admission_time) - epoch_us(stop_time)) / 86400000000.0 <= 30, false) AS readmitted
FROM named LEFT JOIN following USING (stay)
