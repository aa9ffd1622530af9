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
c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE p_m) AS pm, count(*) FILTER (WHERE n_pid IS NULL) AS pz, count(*) FILTER (WHERE n_pid IS NOT NULL AND NOT p_m) AS po,
           count(*) FILTER (WHERE o_m) AS om, count(*) FILTER (WHERE n_oid IS NULL) AS oz, count(*) FILTER (WHERE n_oid IS NOT NULL AND NOT o_m) AS oo,
           count(*) FILTER (WHERE y_m) AS ym, count(*) FILTER (WHERE n_yid IS NULL) AS yz, count(*) FILTER (WHERE n_yid IS NOT NULL AND NOT y_m) AS yo
    FROM flagged
),
r AS (
    SELECT 1 AS o, 'patient' AS dimension, n, pm AS m, pz AS z, po AS orp FROM c
    UNION ALL SELECT 2, 'organization', n, om, oz, oo FROM c
    UNION ALL SELECT 3, 'payer', n, ym, yz, yo FROM c
)
SELECT dimension, CAST(n AS BIGINT) AS encounter_count, CAST(m AS BIGINT) AS matched_count,
       CAST(z AS BIGINT) AS null_key_count, CAST(orp AS BIGINT) AS orphan_count,
       CAST(CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(m AS HUGEINT) * 10000) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(m AS HUGEINT) * 10000) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS match_percent
FROM r ORDER BY o
