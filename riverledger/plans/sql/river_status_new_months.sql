WITH limits AS (
    SELECT river_id, month(month_start) AS month_of_year, quantile_cont(q, [0.1, 0.25, 0.75, 0.9]) AS raw,
        raw[1] AS p10,
        if(raw[2] > p10, raw[2], p10 + 0.001) AS p25,
        if(raw[3] > p25, raw[3], p25 + 0.001) AS p75,
        if(raw[4] > p75, raw[4], p75 + 0.001) AS p90
    FROM {monthly_values}
    WHERE in_baseline AND q IS NOT NULL
    GROUP BY river_id, month_of_year
)
SELECT means.river_id, month_start, q,
    CASE WHEN q >= p90 THEN 5 WHEN q >= p75 THEN 4 WHEN q >= p25 THEN 3 WHEN q >= p10 THEN 2 ELSE 1 END AS status_class
FROM {update_monthly_stores} means
JOIN limits ON limits.river_id = means.river_id AND month_of_year = month(month_start)
