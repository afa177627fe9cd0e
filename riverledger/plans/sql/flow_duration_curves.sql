SELECT river_id, unnest([5, 10, 25, 50, 75, 90, 95]) AS exceedance_pct,
    unnest(quantile_cont(q, [0.95, 0.9, 0.75, 0.5, 0.25, 0.1, 0.05])) AS q, count(*) AS day_count
FROM {daily_values}
WHERE q IS NOT NULL
GROUP BY river_id
