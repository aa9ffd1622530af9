WITH joined AS (
    SELECT year(e.start_time AT TIME ZONE 'UTC')::INTEGER AS encounter_year, coalesce(e.encounter_class, 'Unknown') AS encounter_class,
        coalesce(p.name, 'No matched payer') AS payer_name, o.state AS organization_state,
        translate(lower(trim(e.patient_id)), '{}-', '') AS patient, e.total_claim_cost AS claim, coalesce(e.payer_coverage, 0) AS coverage
    FROM encounters e
    LEFT JOIN payers p ON translate(lower(trim(e.payer_id)), '{}-', '') = translate(lower(trim(p.id)), '{}-', '')
    LEFT JOIN organizations o ON translate(lower(trim(e.organization_id)), '{}-', '') = translate(lower(trim(o.id)), '{}-', '')
)
SELECT concat_ws(',', CASE WHEN grouping(encounter_year) = 0 THEN 'encounter_year' END,
        CASE WHEN grouping(encounter_class) = 0 THEN 'encounter_class' END, CASE WHEN grouping(payer_name) = 0 THEN 'payer_name' END,
        CASE WHEN grouping(organization_state) = 0 THEN 'organization_state' END) AS grouped_by,
    encounter_year, encounter_class, payer_name, organization_state, count(*) AS encounter_count, count(DISTINCT patient) AS distinct_patient_count,
    sum(claim)::DECIMAL(38,2) AS total_claim_cost, sum(claim - coverage)::DECIMAL(38,2) AS total_patient_responsibility
FROM joined
GROUP BY CUBE (encounter_year, encounter_class, payer_name, organization_state)
