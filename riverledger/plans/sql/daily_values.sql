-- One value per river and day; null if it is missing.
SELECT DISTINCT river_id, step_time::DATE AS flow_date, if(isnan(q), NULL, q::DOUBLE) AS q FROM daily_discharge
