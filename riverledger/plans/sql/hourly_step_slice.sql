SELECT river_id, step_time, dense_rank() OVER (ORDER BY step_time) - 1 AS step_position, q
FROM {store_values}
WHERE store_name = 'hourly'
QUALIFY step_position >= 24 AND step_time < {last_stored_hour}
