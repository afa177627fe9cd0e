WITH days AS (
    SELECT unnest(generate_series(
        {last_stored_hour} + INTERVAL 1 HOUR, TIMESTAMP '2020-08-09' - INTERVAL 5 DAY, INTERVAL 1 DAY
    ))::DATE AS due_day
), months AS (
    SELECT 'era5_' || strftime(min(due_day), '%Y%m%d-') || strftime(max(due_day), '%Y%m%d.nc') AS file_name,
        min(due_day) AS first_day, max(due_day) AS last_day, count(*)::INT AS day_count,
        list(strftime(due_day, '%d') ORDER BY due_day) AS day_list
    FROM days
    GROUP BY date_trunc('month', due_day)
)
SELECT file_name, first_day, last_day, day_count,
    file_name IN (SELECT file_name FROM runoff_files) AS landed,
    json_object(
        'product_type', ['reanalysis'], 'download_format', 'unarchived', 'data_format', 'netcdf',
        'variable', ['runoff'], 'year', year(first_day), 'month', strftime(first_day, '%m'), 'day', day_list,
        'time', list_transform(range(24), lambda h: printf('%02d:00', h))
    )::VARCHAR AS request
FROM months
