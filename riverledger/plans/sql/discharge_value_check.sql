SELECT store_name, river_id, count(DISTINCT step_time) AS step_count, axis_steps - step_count AS absent_steps,
    count(DISTINCT step_time) FILTER (q IS NULL) AS missing_values,
    min(step_time) FILTER (q IS NULL) AS first_missing,
    count(*) - step_count AS repeated_rows
FROM {store_rows}
JOIN (SELECT store_name, count(DISTINCT step_time) AS axis_steps FROM {store_rows} GROUP BY ALL) USING (store_name)
GROUP BY store_name, river_id, axis_steps
HAVING absent_steps + missing_values + repeated_rows > 0
