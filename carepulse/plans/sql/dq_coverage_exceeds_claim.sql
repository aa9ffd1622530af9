SELECT 'Payer coverage exceeds total claim cost' AS check_name,
       CAST(count(*) FILTER (WHERE payer_coverage > total_claim_cost) AS BIGINT) AS issue_count
FROM encounters
