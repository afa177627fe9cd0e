SELECT vpu, river_id, valid_time, coalesce(sum(ro * area), 0) / 3600 AS inflow_m3s,
    weight_rows - count(ro * area) AS skipped_weights
FROM (SELECT *, if(isnan(area_m2), NULL, area_m2) AS area, count(*) OVER (PARTITION BY vpu, river_id) AS weight_rows FROM grid_weights)
JOIN {effective_runoff} USING (cell_id)
GROUP BY vpu, river_id, valid_time, weight_rows
