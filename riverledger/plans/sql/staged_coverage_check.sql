WITH regions AS (
    SELECT vpu, count(river_id) AS rivers
    FROM (SELECT vpu, river_id FROM river_network UNION SELECT vpu, NULL FROM staged_discharge)
    GROUP BY vpu
), files AS (
    SELECT file_name, count(DISTINCT step_time) AS steps, min(written_at) AS begun_at,
        unnest((SELECT list(vpu) FROM regions)) AS vpu
    FROM staged_discharge
    GROUP BY file_name
), delivered AS (
    SELECT file_name, vpu, count(DISTINCT (river_id, step_time)) AS delivered, max(written_at) AS finished_at
    FROM staged_discharge
    GROUP BY ALL
)
SELECT file_name, vpu, coalesce(delivered, 0) AS value_count, rivers * steps AS expected_count,
    CASE value_count WHEN 0 THEN 'absent' WHEN expected_count THEN 'complete' ELSE 'uneven' END AS verdict,
    date_sub('second', begun_at, finished_at) AS delay_s
FROM files JOIN regions USING (vpu) LEFT JOIN delivered USING (file_name, vpu)
