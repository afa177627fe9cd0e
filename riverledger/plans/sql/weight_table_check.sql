WITH pieces AS (
    SELECT vpu, river_id, cell_id, if(isnan(area_m2), NULL, area_m2) AS area, cell_id NOT IN (SELECT cell_id FROM runoff_grid) AS uncovered
    FROM grid_weights
)
SELECT vpu, river_id, count(cell_id) AS weight_rows,
    coalesce(sum(area), 0) AS area_m2,
    coalesce(sum(area) FILTER (uncovered), 0) AS uncovered_m2,
    CASE WHEN count(ordinal) = 0 THEN 'unknown_river'
         WHEN weight_rows = 0 THEN 'no_weights'
         WHEN count(area) < weight_rows THEN 'missing_area'
         WHEN bool_or(uncovered) THEN 'unknown_cell' ELSE 'ok' END AS verdict
FROM river_network FULL JOIN pieces USING (vpu, river_id)
GROUP BY vpu, river_id
