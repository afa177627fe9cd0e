-- The rows of all three stores, repeats included, with null for every missing value.
SELECT store_name, river_id, step_time, if(isnan(q), NULL, q::DOUBLE) AS q
FROM (
    SELECT 'hourly' AS store_name, * FROM hourly_discharge
    UNION ALL SELECT 'daily', * FROM daily_discharge
    UNION ALL SELECT 'monthly', * FROM monthly_discharge
)
