WITH stored AS (
    SELECT DISTINCT river_id, true AS is_stored FROM hourly_discharge
), files AS (
    SELECT file_name, name_rank, min(step_time) AS first_time, max(step_time) AS last_time,
        coalesce(last_time > {last_stored_hour}, false) AS is_new,
        CASE WHEN count(DISTINCT step_time) <= date_diff('hour', first_time, last_time) THEN 'absent_hours'
             WHEN hour(last_time) != 23 THEN 'unfinished_day'
             WHEN count(is_stored) < count(*) THEN 'unknown_rivers'
             WHEN count(DISTINCT river_id) < (SELECT count(*) FROM stored) THEN 'absent_rivers'
             WHEN count(*) < count(DISTINCT river_id) * count(DISTINCT step_time) THEN 'absent_rows'
             WHEN count(q) < count(*) THEN 'missing_values' END AS flaw
    FROM {staged_values} JOIN {natural_ranks} USING (file_name) LEFT JOIN stored USING (river_id)
    GROUP BY file_name, name_rank
)
FROM {file_verdicts}
