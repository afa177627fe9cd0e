-- Each river's mean in every month of the daily store.
SELECT river_id, date_trunc('month', flow_date)::DATE AS month_start, avg(q) AS q, count(q)::INT AS valid_days
FROM {daily_values}
GROUP BY ALL
