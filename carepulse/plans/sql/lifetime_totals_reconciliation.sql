WITH t AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(patient_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(patient_id)) END AS k, count(*) AS n, min(start_time) AS first_s, max(start_time) AS last_s,
           sum(total_claim_cost) AS claim, sum(CASE WHEN total_claim_cost IS NOT NULL THEN total_claim_cost - coalesce(payer_coverage, 0) END) AS resp, sum(payer_coverage) AS cov,
           count(DISTINCT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(organization_id)) END) AS orgs
    FROM encounters WHERE patient_id IS NOT NULL GROUP BY 1
),
p AS (SELECT *, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS pkey FROM patients)
SELECT p.pkey AS patient_id, CAST(coalesce(t.n, 0) AS BIGINT) AS encounter_count,
       p.healthcare_expenses,
       CAST(coalesce(t.resp, 0) AS DECIMAL(38,2)) AS encounter_responsibility_total,
       CAST(p.healthcare_expenses - coalesce(t.resp, 0) AS DECIMAL(38,2)) AS expenses_difference,
       p.healthcare_coverage,
       CAST(coalesce(t.cov, 0) AS DECIMAL(38,2)) AS encounter_coverage_total,
       CAST(p.healthcare_coverage - coalesce(t.cov, 0) AS DECIMAL(38,2)) AS coverage_difference
FROM p LEFT JOIN t ON p.pkey = t.k
