-- One depth per cell and hour, from the greatest file name.
SELECT * FROM {runoff_values}
QUALIFY file_name = max(file_name) OVER (PARTITION BY cell_id, valid_time)
