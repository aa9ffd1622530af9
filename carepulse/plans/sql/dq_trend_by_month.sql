WITH e AS (
    SELECT *, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS n_id, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END AS n_pid, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(organization_id)) END AS n_oid,
           CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(payer_id)) END AS n_yid, CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS encounter_month
    FROM encounters
),
pk AS (SELECT DISTINCT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM patients),
ok AS (SELECT DISTINCT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM organizations),
yk AS (SELECT DISTINCT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS k FROM payers),
flagged AS (
    SELECT e.*, pk.k IS NULL AS patient_orphan,
           (e.n_oid IS NOT NULL AND ok.k IS NULL) AS organization_orphan,
           (e.n_yid IS NOT NULL AND yk.k IS NULL) AS payer_orphan,
           pk.k IS NOT NULL AS p_m, ok.k IS NOT NULL AS o_m, yk.k IS NOT NULL AS y_m
    FROM e LEFT JOIN pk ON e.n_pid = pk.k LEFT JOIN ok ON e.n_oid = ok.k LEFT JOIN yk ON e.n_yid = yk.k
),
m AS (
    SELECT encounter_month, count(*) AS n,
           count(*) FILTER (WHERE start_time IS NULL OR patient_id IS NULL) AS c0,
           count(*) FILTER (WHERE patient_orphan) AS c1,
           count(*) FILTER (WHERE organization_orphan) AS c2,
           count(*) FILTER (WHERE payer_orphan) AS c3,
           count(*) FILTER (WHERE base_encounter_cost < 0 OR total_claim_cost < 0 OR payer_coverage < 0) AS c4,
           count(*) FILTER (WHERE payer_coverage > total_claim_cost) AS c5,
           count(*) FILTER (WHERE stop_time < start_time) AS c6
    FROM flagged GROUP BY 1
)
SELECT * FROM (
    SELECT encounter_month, 'Missing encounter date or patient ID' AS check_name, CAST(c0 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS encounter_count FROM m
    UNION ALL
    SELECT encounter_month, 'Unmatched patient IDs' AS check_name, CAST(c1 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS encounter_count FROM m
    UNION ALL
    SELECT encounter_month, 'Unmatched organization IDs' AS check_name, CAST(c2 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS encounter_count FROM m
    UNION ALL
    SELECT encounter_month, 'Unmatched payer IDs' AS check_name, CAST(c3 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS encounter_count FROM m
    UNION ALL
    SELECT encounter_month, 'Negative cost values' AS check_name, CAST(c4 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS encounter_count FROM m
    UNION ALL
    SELECT encounter_month, 'Payer coverage exceeds total claim cost' AS check_name, CAST(c5 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS encounter_count FROM m
    UNION ALL
    SELECT encounter_month, 'Encounter stop precedes start' AS check_name, CAST(c6 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS encounter_count FROM m
) t
ORDER BY encounter_month NULLS LAST, check_name
