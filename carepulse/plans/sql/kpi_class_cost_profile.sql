WITH agg AS (
    SELECT coalesce(encounter_class, 'Unknown') AS encounter_class,
           count(*) AS n, count(total_claim_cost) AS claims,
           sum(total_claim_cost) AS total,
           percentile_cont(0.5) WITHIN GROUP (ORDER BY CAST(total_claim_cost * 100 AS BIGINT)) AS median_cents,
           sum(CASE WHEN total_claim_cost IS NOT NULL THEN total_claim_cost - coalesce(payer_coverage, 0) END) AS resp
    FROM encounters
    GROUP BY 1
)
SELECT encounter_class,
       CAST(n AS BIGINT) AS encounter_count,
       CAST(claims AS BIGINT) AS claim_count,
       CAST(total AS DECIMAL(38,2)) AS total_claim_cost,
       CAST(CAST(CASE WHEN (CAST(claims AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((total) * 100 AS HUGEINT)) * sign(CAST(claims AS HUGEINT)) * ((2 * abs(CAST((total) * 100 AS HUGEINT)) + abs(CAST(claims AS HUGEINT))) // (2 * abs(CAST(claims AS HUGEINT)))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS average_claim_cost,
       CAST(CAST(CAST(sign(median_cents) * floor(abs(median_cents) + 0.5) AS HUGEINT) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS median_claim_cost,
       CAST(resp AS DECIMAL(38,2)) AS total_patient_responsibility
FROM agg
ORDER BY encounter_count DESC, encounter_class
