WITH working AS (
    SELECT store_name, 'time' AS axis, step_time::VARCHAR AS item, 1 AS here FROM {store_rows}
    UNION SELECT store_name, 'river', river_id::VARCHAR, 1 FROM {store_rows}
), published AS (
    SELECT store_name, 'time' AS axis, step_time::VARCHAR AS item, 1 AS there FROM {published_values}
    UNION SELECT store_name, 'river', river_id::VARCHAR, 1 FROM published_series
), axes AS (
    SELECT store_name, unnest(['time', 'river']) AS axis FROM (SELECT unnest(['hourly', 'daily', 'monthly']) AS store_name)
)
SELECT store_name, axis, count(here) AS local_count, count(there) AS published_count,
    count(item) - count(there) AS only_local, count(item) - count(here) AS only_published,
    only_local + only_published = 0 AS ok
FROM axes LEFT JOIN (FROM working FULL JOIN published USING (store_name, axis, item)) USING (store_name, axis)
GROUP BY store_name, axis
