-- One value per river and month; null if it is missing.
SELECT DISTINCT river_id, step_time::DATE AS month_start, if(isnan(q), NULL, q::DOUBLE) AS q,
    year(step_time) BETWEEN 1990 AND 2019 AS in_baseline
FROM monthly_discharge
