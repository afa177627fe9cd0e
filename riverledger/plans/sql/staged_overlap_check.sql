WITH steps AS (SELECT DISTINCT file_name, step_time FROM staged_discharge)
SELECT *, stored_steps = 0 AND shared_steps = 0 AS ok
FROM (
    SELECT file_name, min(step_time) AS first_time, max(step_time) AS last_time, count(*) AS step_count,
        count(*) FILTER (step_time IN (SELECT step_time FROM hourly_discharge)) AS stored_steps,
        count(*) FILTER (step_time IN (SELECT step_time FROM steps GROUP BY step_time HAVING count(*) > 1)) AS shared_steps
    FROM steps
    GROUP BY file_name
)
