SELECT river_id, list(month_start ORDER BY month_start) AS month_starts, list(q ORDER BY month_start) AS q_values
FROM {monthly_values} SEMI JOIN basin_rivers USING (river_id)
GROUP BY river_id
