SELECT file_name, valid_time, count(*) AS cell_count, file_cells - count(*) AS absent_cells,
    count(*) FILTER (ro IS NULL) AS null_count,
    count(*) FILTER (isnan(ro)) AS nan_count,
    count(*) FILTER (ro < 0) AS negative_count,
    absent_cells + null_count + nan_count = 0 AS ok
FROM (SELECT DISTINCT * FROM runoff_grid)
JOIN (SELECT file_name, count(DISTINCT cell_id) AS file_cells FROM runoff_grid GROUP BY ALL) USING (file_name)
GROUP BY file_name, valid_time, file_cells
