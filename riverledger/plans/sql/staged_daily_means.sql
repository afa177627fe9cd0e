SELECT file_name, river_id, step_time::DATE AS flow_date, avg(q) AS q, count(*)::INT AS hour_count, count(q)::INT AS valid_hours
FROM {staged_values}
GROUP BY ALL
