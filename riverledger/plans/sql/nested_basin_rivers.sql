SELECT listed.basin_id, listed.river_id, arg_min(through_id, hop_count) AS next_listed_id, min(hop_count) AS hop_count
FROM basin_rivers listed
JOIN {river_paths} paths ON paths.river_id = listed.river_id AND hop_count > 0
JOIN basin_rivers below ON below.basin_id = listed.basin_id AND below.river_id = through_id
GROUP BY ALL
