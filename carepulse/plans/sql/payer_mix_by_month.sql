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
    SELECT CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS encounter_month, payer_name, count(*) AS n,
           sum(total_claim_cost) AS claim, sum(payer_coverage) AS coverage
    FROM named GROUP BY 1, 2
)
SELECT encounter_month, payer_name, CAST(n AS BIGINT) AS encounter_count,
       CAST(CAST(CASE WHEN (CAST(sum(n) OVER (PARTITION BY encounter_month) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(n AS HUGEINT) * 10000) * sign(CAST(sum(n) OVER (PARTITION BY encounter_month) AS HUGEINT)) * ((2 * abs(CAST(n AS HUGEINT) * 10000) + abs(CAST(sum(n) OVER (PARTITION BY encounter_month) AS HUGEINT))) // (2 * abs(CAST(sum(n) OVER (PARTITION BY encounter_month) AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS encounter_share_percent,
       CAST(claim AS DECIMAL(38,2)) AS total_claim_cost,
       CAST(coverage AS DECIMAL(38,2)) AS total_payer_coverage,
       CAST(CAST(CASE WHEN (CAST((claim) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((coverage) * 100 * 10000 AS HUGEINT)) * sign(CAST((claim) * 100 AS HUGEINT)) * ((2 * abs(CAST((coverage) * 100 * 10000 AS HUGEINT)) + abs(CAST((claim) * 100 AS HUGEINT))) // (2 * abs(CAST((claim) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS payer_coverage_percent
FROM agg
ORDER BY encounter_month NULLS LAST, payer_name
