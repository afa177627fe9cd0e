-- The verdict on each row of `files`, which the including statement defines.
SELECT file_name, first_time, last_time,
    CASE WHEN NOT is_new THEN 'skipped' WHEN faults > 0 THEN 'refused' ELSE 'admitted' END AS verdict,
    coalesce(fault, if(faults > 0, 'follows_refused_file', NULL)) AS reason
FROM (
    SELECT *,
        CASE WHEN last_time IS NULL THEN 'no_whole_day'
             WHEN NOT is_new THEN 'already_stored'
             WHEN first_time <= time_before THEN 'overlaps_earlier_hours'
             WHEN first_time > time_before + INTERVAL 1 HOUR THEN 'starts_late' ELSE flaw END AS fault,
        count(fault) OVER (PARTITION BY is_new ORDER BY name_rank) AS faults
    FROM (
        SELECT *, coalesce(lag(last_time) OVER (PARTITION BY is_new ORDER BY name_rank), {last_stored_hour}) AS time_before
        FROM files
    )
)
