SELECT basin_id, month_start, coalesce(sum(q ORDER BY q), 0) AS q, count(*) AS pair_count, count(*) - count(q) AS missing_count
FROM {monthly_values} JOIN basin_rivers USING (river_id)
GROUP BY ALL
