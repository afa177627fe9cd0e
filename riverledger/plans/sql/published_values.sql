-- The published copy with one row per step.
SELECT store_name, river_id, time_chunk, step_times[entry] AS step_time, if(isnan(q_values[entry]), NULL, q_values[entry]::DOUBLE) AS q
FROM (SELECT *, unnest(range(1, len(step_times) + 1)) AS entry FROM published_series)
