-- The area of each river's own catchment.
SELECT river_id, coalesce(sum(if(isnan(area_m2), NULL, area_m2)), 0) AS own_area_m2
FROM river_network LEFT JOIN grid_weights USING (vpu, river_id)
GROUP BY river_id
