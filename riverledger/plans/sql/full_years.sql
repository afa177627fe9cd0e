-- The years with all twelve values, of the rivers that have at least ten such years.
SELECT river_id, year(month_start) AS flow_year, avg(q) AS mean_q, max(q) AS peak_q,
    (count(*) OVER (PARTITION BY river_id))::INT AS year_count
FROM {monthly_values}
GROUP BY river_id, flow_year
HAVING count(q) = 12
QUALIFY year_count >= 10
