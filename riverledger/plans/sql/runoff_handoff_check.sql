SELECT *, greatest(date_diff('hour', first_hour, last_stored) + 1, 0) AS overlap_hours,
    coalesce(first_hour = last_stored + INTERVAL 1 HOUR, false) AS continues
FROM (
    SELECT {last_stored_hour} AS last_stored, min(valid_time) AS first_hour
    FROM runoff_grid
    WHERE file_name IN (SELECT file_name FROM runoff_grid WHERE valid_time > {last_stored_hour})
)
