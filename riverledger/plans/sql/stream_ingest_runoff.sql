SELECT *,
    CASE WHEN flow_date <= {last_stored_hour} THEN 'stored'
         WHEN hour_count < 24 THEN 'unfinished'
         WHEN value_count < 24 * cell_count THEN 'missing_values' ELSE 'admitted' END AS verdict
FROM (
    SELECT file_name, valid_time::DATE AS flow_date, count(DISTINCT valid_time)::INT AS hour_count,
        count(DISTINCT cell_id) AS cell_count, count(ro) AS value_count, coalesce(sum(ro), 0) AS ro_sum
    FROM {runoff_values}
    GROUP BY ALL
)
