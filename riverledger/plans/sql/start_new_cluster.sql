WITH daily AS (
    SELECT *, date_trunc('month', step_time)::DATE AS month_start FROM {published_values} WHERE store_name = 'daily'
), archived_days AS (
    SELECT unnest(step_times) AS step_time FROM published_series
    WHERE store_name = 'daily' AND time_chunk = 0 AND q_values IS NULL
), means AS (
    SELECT river_id, month_start, avg(q) AS q FROM daily
    WHERE last_day(month_start) <= (SELECT max(step_time) FROM daily)
        AND month_start NOT IN (SELECT step_time FROM monthly_discharge)
    GROUP BY ALL
), flows AS (
    SELECT basin_id, month_start, month(month_start) AS month_of_year, coalesce(sum(q), 0) AS flow,
        if(month_start IN (SELECT date_trunc('month', step_time) FROM archived_days), 'held_back', 'graded') AS verdict
    FROM means JOIN basin_rivers USING (river_id)
    GROUP BY basin_id, month_start
)
SELECT basin_id, month_start, verdict, if(verdict = 'graded', flow, NULL) AS q,
    1 + (q >= raw_p10)::INT + (q >= p25)::INT + (q >= p75)::INT + (q >= p90)::INT AS status_class,
    year_count AS baseline_years
FROM flows JOIN {basin_quantiles} USING (basin_id, month_of_year)
