WITH years AS {full_years}
SELECT later.river_id, later.year_count,
    median((later.mean_q - earlier.mean_q) / (later.flow_year - earlier.flow_year)) AS slope_per_year,
    sum(sign(later.mean_q - earlier.mean_q))::INT AS kendall_s
FROM years later JOIN years earlier ON earlier.river_id = later.river_id AND earlier.flow_year < later.flow_year
GROUP BY ALL
