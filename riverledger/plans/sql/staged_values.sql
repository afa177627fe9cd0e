-- One flow per file, river and hour; null if it is missing.
SELECT DISTINCT vpu, file_name, river_id, step_time, if(isnan(q), NULL, q::DOUBLE) AS q FROM staged_discharge
