WITH axes AS (
    SELECT *, step_number - lag(step_number) OVER (PARTITION BY store_name ORDER BY step_time) - 1 AS skipped
    FROM (SELECT DISTINCT store_name, step_time, step_number FROM {store_values})
), runs AS (
    SELECT *, count(*) FILTER (skipped > 0) OVER (PARTITION BY store_name ORDER BY step_time) AS run FROM axes
)
SELECT store_name, min(step_time) AS first_time, max(step_time) AS last_time, count(*) AS step_count,
    nullif(max(skipped), 0) AS skipped_steps
FROM runs
GROUP BY store_name, run
