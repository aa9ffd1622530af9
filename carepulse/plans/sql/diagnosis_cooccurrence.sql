WITH diagnosed AS (
    SELECT DISTINCT translate(lower(trim(patient_id)), '{}-', '') AS patient, unnest(diagnoses) AS code
    FROM claims
    WHERE regexp_full_match(translate(lower(trim(patient_id)), '{}-', ''), '[0-9a-f]{32}')
), known AS (
    SELECT * FROM diagnosed WHERE code <> ''
), single AS (
    SELECT code, count(*) AS n FROM known GROUP BY code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patient_count, x.n AS patient_count_a, y.n AS patient_count_b,
    count(*) * (SELECT count(DISTINCT patient) FROM known)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM known a JOIN known b ON a.patient = b.patient AND a.code < b.code
JOIN single x ON x.code = a.code JOIN single y ON y.code = b.code
GROUP BY a.code, b.code, x.n, y.n
