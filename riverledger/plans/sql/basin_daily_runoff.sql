WITH pieces AS (
    SELECT basin_id, cell_id, area_m2 AS area, sum(area_m2) OVER (PARTITION BY basin_id) AS basin_area
    FROM basin_rivers JOIN grid_weights USING (river_id)
    WHERE NOT isnan(area_m2)
)
SELECT basin_id, valid_time::DATE AS flow_date, sum(ro * area) AS volume_m3, max(basin_area) AS area_m2,
    1000 * volume_m3 / nullif(area_m2, 0) AS depth_mm
FROM pieces JOIN {effective_runoff} USING (cell_id)
WHERE ro IS NOT NULL
GROUP BY basin_id, flow_date
