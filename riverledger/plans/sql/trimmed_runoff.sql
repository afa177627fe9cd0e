-- Runoff without each file's unfinished last day.
SELECT * FROM {runoff_values}
WINDOW file AS (PARTITION BY file_name)
QUALIFY hour(max(valid_time) OVER file) = 23 OR valid_time::DATE < (max(valid_time) OVER file)::DATE
