SELECT river_id, year(flow_date)::INT AS flow_year, count(*)::INT AS window_count,
    min(mean_q) AS low_q, first(flow_date ORDER BY mean_q, flow_date) AS end_date
FROM (
    SELECT river_id, flow_date, avg(q) OVER week AS mean_q
    FROM {daily_values}
    WINDOW week AS (PARTITION BY river_id ORDER BY flow_date RANGE INTERVAL 6 DAYS PRECEDING)
    QUALIFY count(q) OVER week = 7
)
GROUP BY ALL
