SELECT river_id, month_start, q FROM {monthly_values} SEMI JOIN basin_rivers USING (river_id) WHERE in_baseline
