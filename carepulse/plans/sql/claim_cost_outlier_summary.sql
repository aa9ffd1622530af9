WITH q AS (
    SELECT count(total_claim_cost) AS n, sum(total_claim_cost) AS total,
           percentile_cont(0.25) WITHIN GROUP (ORDER BY CAST(total_claim_cost * 100 AS BIGINT)) AS q1c,
           percentile_cont(0.5) WITHIN GROUP (ORDER BY CAST(total_claim_cost * 100 AS BIGINT)) AS q2c,
           percentile_cont(0.75) WITHIN GROUP (ORDER BY CAST(total_claim_cost * 100 AS BIGINT)) AS q3c
    FROM encounters
),
f AS (
    SELECT *, q1c - 1.5 * (q3c - q1c) AS lowc, q3c + 1.5 * (q3c - q1c) AS highc FROM q
)
SELECT CAST(n AS BIGINT) AS claim_count,
       CAST(CAST(CAST(sign(q1c) * floor(abs(q1c) + 0.5) AS HUGEINT) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS q1_claim_cost,
       CAST(CAST(CAST(sign(q2c) * floor(abs(q2c) + 0.5) AS HUGEINT) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS median_claim_cost,
       CAST(CAST(CAST(sign(q3c) * floor(abs(q3c) + 0.5) AS HUGEINT) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS q3_claim_cost,
       CAST(CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((total) * 100 AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST((total) * 100 AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS mean_claim_cost,
       CAST(CAST(CAST(sign(lowc) * floor(abs(lowc) + 0.5) AS HUGEINT) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS lower_fence,
       CAST(CAST(CAST(sign(highc) * floor(abs(highc) + 0.5) AS HUGEINT) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS upper_fence,
       CAST((SELECT count(*) FROM encounters WHERE total_claim_cost * 100 < f.lowc) AS BIGINT) AS low_outlier_count,
       CAST((SELECT count(*) FROM encounters WHERE total_claim_cost * 100 > f.highc) AS BIGINT) AS high_outlier_count
FROM f
