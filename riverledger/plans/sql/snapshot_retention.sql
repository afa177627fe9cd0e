SELECT vpu, site, state_token, state_time,
    CASE WHEN state_time IS NULL THEN 'malformed'
         WHEN state_time = high_water THEN 'current'
         WHEN state_time < high_water THEN 'older' ELSE 'newer' END AS verdict,
    count(*) AS value_count,
    count(*) - count(q) AS missing_count,
    site != 'local' OR verdict = 'current' AS kept
FROM (SELECT *, {last_stored_hour} AS high_water FROM {dated_snapshots})
GROUP BY vpu, site, state_token, state_time, high_water
