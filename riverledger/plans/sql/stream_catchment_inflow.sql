SELECT vpu, river_id, valid_time::DATE AS flow_date, sum(ro * area_m2) AS volume_m3, count(DISTINCT valid_time)::INT AS hour_count
FROM grid_weights JOIN {effective_runoff} USING (cell_id)
WHERE NOT isnan(ro * area_m2)
GROUP BY ALL
