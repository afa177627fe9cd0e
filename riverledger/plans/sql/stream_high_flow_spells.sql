WITH limits AS (
    SELECT river_id, month(month_start) AS month_of_year, quantile_cont(q, 0.9) AS limit_q
    FROM {monthly_values}
    WHERE in_baseline
    GROUP BY ALL
), high AS (
    SELECT hours.*, step_time - to_hours(row_number() OVER (PARTITION BY hours.river_id ORDER BY step_time)) AS spell
    FROM {effective_staged} hours
    JOIN limits ON limits.river_id = hours.river_id AND month_of_year = month(step_time)
    WHERE q > limit_q
)
SELECT river_id, min(step_time) AS first_time, max(step_time) AS last_time, count(*)::INT AS hour_count, max(q) AS peak_q
FROM high
GROUP BY river_id, spell
