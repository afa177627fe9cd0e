-- One value per store, river and step, with the step's length and a number that counts steps.
SELECT DISTINCT *,
    CASE store_name WHEN 'hourly' THEN INTERVAL 1 HOUR WHEN 'daily' THEN INTERVAL 1 DAY ELSE INTERVAL 1 MONTH END AS step,
    CASE store_name
        WHEN 'hourly' THEN date_diff('hour', TIMESTAMP '1900-01-01', step_time)
        WHEN 'daily' THEN date_diff('day', TIMESTAMP '1900-01-01', step_time)
        ELSE date_diff('month', TIMESTAMP '1900-01-01', step_time)
    END AS step_number
FROM {store_rows}
