WITH stored AS (
    SELECT DISTINCT river_id, true AS is_stored FROM hourly_discharge
), files AS (
    SELECT file_name, min(step_time) AS first_time, max(step_time) AS last_time,
        hour(last_time) = 23 AND count(q) = count(*) AND count(is_stored) = count(*)
            AND count(*) = (SELECT count(*) FROM stored) * (date_diff('hour', first_time, last_time) + 1) AS is_full
    FROM {staged_values} LEFT JOIN stored USING (river_id)
    GROUP BY file_name
    HAVING last_time > {last_stored_hour}
), judged AS (
    SELECT file_name, name_rank,
        is_full AND first_time - INTERVAL 1 HOUR = coalesce(lag(last_time) OVER (ORDER BY name_rank), {last_stored_hour}) AS passes
    FROM files JOIN {natural_ranks} USING (file_name)
), hours AS (
    SELECT river_id, step_time, q FROM {staged_values}
    WHERE file_name IN (SELECT file_name FROM judged QUALIFY bool_and(passes) OVER (ORDER BY name_rank))
), days AS (
    SELECT river_id, step_time::DATE::TIMESTAMP AS step_time, avg(q) AS q FROM hours GROUP BY ALL
)
SELECT 'hourly' AS store_name, * FROM hours
UNION ALL
SELECT 'daily', * FROM days ANTI JOIN daily_discharge USING (river_id, step_time)
