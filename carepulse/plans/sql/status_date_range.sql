SELECT CAST(min(start_time) AT TIME ZONE 'UTC' AS DATE) AS first_encounter,
       CAST(max(start_time) AT TIME ZONE 'UTC' AS DATE) AS last_encounter,
       CAST(count(*) AS BIGINT) AS encounter_count
FROM encounters
