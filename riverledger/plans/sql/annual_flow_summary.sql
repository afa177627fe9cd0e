SELECT river_id, year(month_start)::INT AS flow_year, count(*)::INT AS month_count,
    sum(q * seconds) AS volume_m3, volume_m3 / sum(seconds) AS mean_q,
    max(q) AS peak_q, first(month_start ORDER BY q DESC, month_start) AS peak_month
FROM (SELECT *, day(last_day(month_start)) * 86400 AS seconds FROM {monthly_values} WHERE q IS NOT NULL)
GROUP BY river_id, flow_year
