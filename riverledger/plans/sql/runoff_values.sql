-- One depth per file, cell and hour; null if it is missing.
SELECT DISTINCT cell_id, valid_time, latitude, longitude, if(isnan(ro), NULL, ro::DOUBLE) AS ro, file_name FROM runoff_grid
