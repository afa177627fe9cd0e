WITH computed AS (
    SELECT 'daily' AS store_name, river_id, step_time::DATE::TIMESTAMP AS step_time, avg(q) AS computed_q
    FROM {store_values} hours
    WHERE hours.store_name = 'hourly'
    GROUP BY ALL
    HAVING count(*) = 24
    UNION ALL
    SELECT 'monthly', river_id, date_trunc('month', flow_date)::TIMESTAMP AS month_start, avg(q)
    FROM {daily_values}
    GROUP BY river_id, month_start
    HAVING count(*) = day(last_day(month_start))
)
SELECT store_name, river_id, step_time, q AS stored_q, computed_q
FROM {store_values} JOIN computed USING (store_name, river_id, step_time)
WHERE (q IS NULL) != (computed_q IS NULL) OR abs(q - computed_q) > 0.01 * abs(computed_q)
