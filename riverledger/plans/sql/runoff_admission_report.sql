WITH files AS (
    SELECT file_name, name_rank, min(valid_time) AS first_time, max(valid_time) AS last_time,
        coalesce(last_time > {last_stored_hour}, false) AS is_new,
        CASE WHEN count(DISTINCT valid_time) <= date_diff('hour', first_time, last_time) THEN 'absent_hours'
             WHEN count(ro) < count(DISTINCT cell_id) * count(DISTINCT valid_time) THEN 'missing_values' END AS flaw
    FROM {natural_ranks} SEMI JOIN runoff_grid USING (file_name) LEFT JOIN {trimmed_runoff} USING (file_name)
    GROUP BY file_name, name_rank
)
FROM {file_verdicts}
