SELECT basin_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS month_count,
    (count(*) FILTER (status_class = 1))::INT AS severe_months, min(q) AS min_q
FROM (
    SELECT *, month_start - to_months((row_number() OVER (PARTITION BY basin_id ORDER BY month_start))::INT) AS spell
    FROM {basin_status_history}
    WHERE status_class <= 2
)
GROUP BY basin_id, spell
