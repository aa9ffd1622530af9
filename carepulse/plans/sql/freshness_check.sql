WITH f AS (SELECT 'Data freshness' AS check_name, max(start_time) AS latest_start_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '2021-01-01 00:00:00+00') - epoch_us(max(start_time))) / 86400000000.0) AS BIGINT) AS days_since_latest
FROM encounters)
SELECT check_name, latest_start_time, days_since_latest,
       CASE WHEN days_since_latest <= 30 THEN 'PASS' ELSE 'REVIEW' END AS status
FROM f
