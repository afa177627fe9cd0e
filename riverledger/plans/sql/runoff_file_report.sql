WITH whole AS (
    SELECT file_name, count(DISTINCT valid_time) AS steps, min(valid_time) AS first_time, max(valid_time) AS last_time,
        count(*) - count(DISTINCT (cell_id, valid_time)) AS repeated
    FROM runoff_grid
    GROUP BY file_name
), trimmed AS (
    SELECT file_name, count(DISTINCT valid_time) AS kept, max(valid_time) AS kept_until FROM {trimmed_runoff} GROUP BY ALL
), late AS (
    SELECT file.file_name FROM runoff_files file
    SEMI JOIN runoff_files other ON other.file_name > file.file_name AND other.landed_at < file.landed_at
)
SELECT file_name, coalesce(steps, 0) AS step_count, first_time, last_time, coalesce(kept, 0) AS kept_steps, kept_until,
    CASE WHEN steps IS NULL THEN 'empty' WHEN kept IS NULL THEN 'dropped'
         WHEN kept < steps THEN 'trimmed' ELSE 'whole' END AS verdict,
    coalesce(repeated, 0) AS repeated_rows,
    file_name IN (FROM late) AS landed_late
FROM runoff_files FULL JOIN whole USING (file_name) LEFT JOIN trimmed USING (file_name)
