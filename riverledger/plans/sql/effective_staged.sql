-- One flow per river and hour, from the least file name.
SELECT * FROM {staged_values}
QUALIFY file_name = min(file_name) OVER (PARTITION BY river_id, step_time)
