SELECT through_id AS river_id, vpu, max(own_area_m2) FILTER (hop_count = 0) AS own_area_m2,
    count(*) AS river_count, sum(own_area_m2) AS drained_area_m2
FROM {river_paths} JOIN {own_areas} USING (river_id)
GROUP BY through_id, vpu
