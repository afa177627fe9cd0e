-- Every file name with its place in natural order.
SELECT file_name,
    row_number() OVER (
        ORDER BY list_transform(
            regexp_extract_all('_' || file_name, '[0-9]+|[^0-9]+'),
            lambda run: if(regexp_full_match(run, '[0-9]+'), lpad(run, 100, '0'), run)
        ), file_name
    ) AS name_rank
FROM (SELECT file_name FROM runoff_grid UNION SELECT file_name FROM staged_discharge)
