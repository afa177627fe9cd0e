SELECT river_id, return_years, year_count,
    mean_peak - spread * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1 / return_years))) AS q
FROM (
    SELECT river_id, year_count, avg(peak_q) AS mean_peak, stddev_samp(peak_q) AS spread,
        unnest([2, 5, 10, 25, 50, 100]) AS return_years
    FROM {full_years}
    GROUP BY river_id, year_count
)
