SELECT strftime(flow_date, '%Y-%m-01') AS month_key, count(DISTINCT flow_date)::INT AS day_count,
    day(last_day(max(flow_date)))::INT AS days_in_month, count(DISTINCT river_id) AS river_count,
    CASE WHEN date_trunc('month', max(flow_date)) IN (SELECT step_time FROM monthly_discharge) THEN 'stored'
         WHEN max(flow_date) = (SELECT max(step_time) FROM daily_discharge) AND day(max(flow_date)) < days_in_month THEN 'open'
         ELSE 'due' END AS verdict
FROM {daily_values}
GROUP BY month_key
