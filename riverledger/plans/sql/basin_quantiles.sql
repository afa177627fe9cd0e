-- Each basin's baseline quantiles per calendar month, as they are and repaired.
SELECT *,
    if(raw_p25 > raw_p10, raw_p25, raw_p10 + 0.001) AS p25,
    if(raw_p75 > p25, raw_p75, p25 + 0.001) AS p75,
    if(raw_p90 > p75, raw_p90, p75 + 0.001) AS p90
FROM (
    SELECT basin_id, month(month_start)::INT AS month_of_year, count(*)::INT AS year_count,
        quantile_cont(q, 0.1) AS raw_p10, quantile_cont(q, 0.25) AS raw_p25,
        quantile_cont(q, 0.75) AS raw_p75, quantile_cont(q, 0.9) AS raw_p90
    FROM {basin_monthly_flow}
    WHERE year(month_start) BETWEEN 1990 AND 2019
    GROUP BY ALL
)
