SELECT basin_id, count(*) FILTER (is_listed) AS listed_rivers, count(*) AS source_rivers, sum(own_area_m2) AS area_m2
FROM (
    SELECT basin_id, paths.river_id, min(hop_count) = 0 AS is_listed
    FROM basin_rivers JOIN {river_paths} paths ON through_id = basin_rivers.river_id
    GROUP BY ALL
) JOIN {own_areas} USING (river_id)
GROUP BY basin_id
