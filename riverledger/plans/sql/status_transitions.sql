WITH graded AS {basin_status_history}
SELECT later.month_start, earlier.status_class AS from_class, later.status_class AS to_class, count(*) AS basin_count,
    count(*) / sum(count(*)) OVER (PARTITION BY later.month_start, earlier.status_class) AS from_share
FROM graded earlier
JOIN graded later ON later.basin_id = earlier.basin_id AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
GROUP BY 1, 2, 3
