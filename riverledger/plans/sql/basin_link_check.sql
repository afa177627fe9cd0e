WITH basins AS (SELECT basin_id FROM basin_rivers UNION SELECT basin_id FROM basin_shapes),
baseline AS (
    SELECT basin_id, count(DISTINCT month(month_start)) AS months
    FROM basin_rivers JOIN {monthly_values} USING (river_id)
    WHERE in_baseline
    GROUP BY basin_id
), shared AS (
    SELECT river_id FROM basin_rivers GROUP BY river_id HAVING count(DISTINCT basin_id) > 1
)
SELECT basin_id, count(river_id) AS pair_rows, count(DISTINCT river_id) AS river_count,
    count(DISTINCT river_id) FILTER (river_id NOT IN (SELECT river_id FROM monthly_discharge)) AS unknown_rivers,
    count(DISTINCT river_id) FILTER (river_id IN (FROM shared)) AS shared_rivers,
    coalesce(max(months), 0)::INT AS baseline_months,
    basin_id IN (SELECT basin_id FROM basin_shapes WHERE shape_wkb IS NOT NULL) AS has_shape
FROM basins LEFT JOIN basin_rivers USING (basin_id) LEFT JOIN baseline USING (basin_id)
GROUP BY basin_id
