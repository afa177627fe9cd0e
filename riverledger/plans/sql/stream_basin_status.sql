WITH flows AS (
    SELECT basin_id, month_start, month(month_start) AS month_of_year, coalesce(sum(q), 0) AS q
    FROM {river_month_means} JOIN basin_rivers USING (river_id)
    GROUP BY ALL
)
SELECT basin_id, month_start, q,
    1 + (q >= p10)::INT + (q >= p25)::INT + (q >= p75)::INT + (q >= p90)::INT AS status_class,
    last_day(month_start) > (SELECT max(step_time) FROM daily_discharge) AS provisional
FROM flows JOIN {build_basin_thresholds} USING (basin_id, month_of_year)
