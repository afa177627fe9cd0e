SELECT store_name, min(step_time) AS first_time, max(step_time) AS last_time,
    strftime(last_time, '%Y%m%d%H%M') AS last_token,
    count(DISTINCT step_time) AS step_count, count(DISTINCT river_id) AS river_count, count(*) AS value_count,
    value_count = step_count * river_count AS is_dense,
    last_time + INTERVAL 5 DAY > TIMESTAMP '2020-06-26 12:00:00' AS within_lag
FROM {store_values}
GROUP BY store_name
