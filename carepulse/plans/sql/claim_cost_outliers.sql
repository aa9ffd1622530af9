WITH q AS (
    SELECT count(total_claim_cost) AS n, sum(total_claim_cost) AS total,
           percentile_cont(0.25) WITHIN GROUP (ORDER BY CAST(total_claim_cost * 100 AS BIGINT)) AS q1c,
           percentile_cont(0.5) WITHIN GROUP (ORDER BY CAST(total_claim_cost * 100 AS BIGINT)) AS q2c,
           percentile_cont(0.75) WITHIN GROUP (ORDER BY CAST(total_claim_cost * 100 AS BIGINT)) AS q3c
    FROM encounters
),
f AS (
    SELECT *, q1c - 1.5 * (q3c - q1c) AS lowc, q3c + 1.5 * (q3c - q1c) AS highc FROM q
),
org AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS okey, name, city, state FROM organizations
),
e AS (
    SELECT CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(id)) END AS encounter_id, start_time, encounter_class, total_claim_cost,
           CASE WHEN regexp_full_match(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), '[0-9a-f]{32}') THEN substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(trim(organization_id), '{', ''), '}', ''), '-', '')), 21, 12) ELSE lower(trim(organization_id)) END AS okey_e, CAST(total_claim_cost * 100 AS DOUBLE) AS c
    FROM encounters
)
SELECT e.encounter_id, e.start_time, e.encounter_class,
       coalesce(o.name, 'Unmatched organization') AS organization_name,
       e.total_claim_cost,
       CASE WHEN e.c > f.highc THEN 'high' ELSE 'low' END AS outlier_side,
       CAST(CAST(CAST(sign(CASE WHEN e.c > f.highc THEN e.c - f.highc ELSE f.lowc - e.c END) * floor(abs(CASE WHEN e.c > f.highc THEN e.c - f.highc ELSE f.lowc - e.c END) + 0.5) AS HUGEINT) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS distance_from_fence
FROM e CROSS JOIN f LEFT JOIN org o ON e.okey_e = o.okey
WHERE e.c > f.highc OR e.c < f.lowc
