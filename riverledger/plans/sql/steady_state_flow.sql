WITH inflows AS (
    SELECT vpu, river_id, sum(depth * if(isnan(area_m2), NULL, area_m2)) / 3600 AS inflow
    FROM grid_weights JOIN (SELECT cell_id, avg(ro) AS depth FROM {effective_runoff} GROUP BY cell_id) USING (cell_id)
    GROUP BY ALL
)
SELECT through_id AS river_id, vpu, coalesce(max(inflow) FILTER (hop_count = 0), 0) AS inflow_m3s, coalesce(sum(inflow), 0) AS q
FROM {river_paths} LEFT JOIN inflows USING (vpu, river_id)
GROUP BY through_id, vpu
