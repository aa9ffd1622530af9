SELECT 'Negative cost values' AS check_name,
       CAST(count(*) FILTER (WHERE base_encounter_cost < 0 OR total_claim_cost < 0 OR payer_coverage < 0) AS BIGINT) AS issue_count
FROM encounters
