WITH e AS (
    SELECT *, CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(payer_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(payer_id)) END AS ykey_e FROM encounters
),
pay AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS ykey, name FROM payers
),
named AS (
    SELECT e.*, coalesce(y.name, 'No matched payer') AS payer_name
    FROM e LEFT JOIN pay y ON e.ykey_e = y.ykey
),
agg AS (
    SELECT payer_name, count(*) AS n, count(total_claim_cost) AS rn, sum(CASE WHEN total_claim_cost IS NOT NULL THEN total_claim_cost - coalesce(payer_coverage, 0) END) AS resp
    FROM named GROUP BY 1
)
SELECT payer_name, CAST(n AS BIGINT) AS encounter_count,
       CAST(rn AS BIGINT) AS responsibility_count,
       CAST(resp AS DECIMAL(38,2)) AS total_patient_responsibility,
       CAST(CAST(CASE WHEN (CAST(rn AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((resp) * 100 AS HUGEINT)) * sign(CAST(rn AS HUGEINT)) * ((2 * abs(CAST((resp) * 100 AS HUGEINT)) + abs(CAST(rn AS HUGEINT))) // (2 * abs(CAST(rn AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS average_patient_responsibility
FROM agg
ORDER BY total_patient_responsibility DESC NULLS FIRST, payer_name
