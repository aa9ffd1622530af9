WITH services AS (
    SELECT 'p' AS kind, encounter_id, base_cost AS cost FROM procedures
    UNION ALL SELECT 'm', encounter_id, total_cost FROM medications
    UNION ALL SELECT 'i', encounter_id, base_cost FROM immunizations
), keyed AS (
    SELECT kind, cost, lower(translate(trim(encounter_id), '{}-', '')) AS hex FROM services
), per_encounter AS (
    SELECT hex,
        count(*) FILTER (kind = 'p') AS pn, coalesce(sum(cost) FILTER (kind = 'p'), 0) AS pc,
        count(*) FILTER (kind = 'm') AS mn, coalesce(sum(cost) FILTER (kind = 'm'), 0) AS mc,
        count(*) FILTER (kind = 'i') AS n, coalesce(sum(cost) FILTER (kind = 'i'), 0) AS c
    FROM keyed WHERE regexp_full_match(hex, '[0-9a-f]{32}') GROUP BY hex
), visits AS (
    SELECT id, total_claim_cost, lower(translate(trim(id), '{}-', '')) AS hex FROM encounters
)
SELECT
    CASE WHEN regexp_full_match(v.hex, '[0-9a-f]{32}') THEN CAST(CAST(v.hex AS UUID) AS VARCHAR) ELSE v.id END AS encounter_id,
    v.total_claim_cost,
    coalesce(pn, 0) AS procedure_count, coalesce(pc, 0) AS procedure_cost,
    coalesce(mn, 0) AS medication_count, coalesce(mc, 0) AS medication_cost,
    coalesce(n, 0) AS immunization_count, coalesce(c, 0) AS immunization_cost,
    coalesce(pc + mc + c, 0) AS service_cost,
    v.total_claim_cost - coalesce(pc + mc + c, 0) AS unexplained_cost
FROM visits v LEFT JOIN per_encounter USING (hex)
