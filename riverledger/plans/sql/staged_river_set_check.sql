WITH held AS (SELECT DISTINCT file_name, river_id FROM staged_discharge),
wanted AS (
    SELECT unnest((SELECT list(DISTINCT file_name) FROM held)) AS file_name, river_id
    FROM (SELECT DISTINCT river_id FROM hourly_discharge)
)
SELECT *, 'missing' AS problem FROM (FROM wanted EXCEPT FROM held)
UNION ALL
SELECT *, 'unknown' FROM (FROM held EXCEPT FROM wanted)
