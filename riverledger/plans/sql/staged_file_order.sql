SELECT vpu, file_name, 'vpu=' || vpu || '/' || file_name AS file_path,
    if(starts_with(file_name, 'Q_'), 'era5_' || file_name[3:], NULL) AS runoff_name,
    min(step_time) AS first_time, max(step_time) AS last_time,
    row_number() OVER (ORDER BY name_rank, vpu) AS sort_position
FROM staged_discharge JOIN {natural_ranks} USING (file_name)
GROUP BY vpu, file_name, name_rank
