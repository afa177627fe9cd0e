SELECT *, source_count = 1 AND coalesce(gap_s, 3600) = 3600 AS ok
FROM (
    SELECT step_time, count(*) AS source_count, bool_or(file_name IS NULL) AS in_store,
        date_diff('second', lag(step_time) OVER (ORDER BY step_time), step_time) AS gap_s
    FROM (SELECT valid_time AS step_time, file_name FROM {trimmed_runoff} UNION SELECT step_time, NULL FROM hourly_discharge)
    GROUP BY step_time
)
