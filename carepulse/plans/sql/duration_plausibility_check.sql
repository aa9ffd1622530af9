WITH c AS (SELECT 'Implausible encounter duration' AS check_name,
       CAST(count(*) FILTER (WHERE epoch_us(stop_time) - epoch_us(start_time) > CAST(72 AS BIGINT) * 3600000000) AS BIGINT) AS issue_count
FROM encounters)
SELECT check_name, issue_count, CASE WHEN issue_count = 0 THEN 'PASS' ELSE 'REVIEW' END AS status FROM c
