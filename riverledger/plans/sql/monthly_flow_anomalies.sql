SELECT river_id, month_start, q, normal_q, 100 * q / nullif(normal_q, 0) AS percent_of_normal, (q - normal_q) / spread AS z_score
FROM (SELECT *, month(month_start) AS month_of_year FROM {monthly_values} WHERE q IS NOT NULL)
LEFT JOIN (
    SELECT river_id, month(month_start) AS month_of_year, avg(q) AS normal_q,
        if(count(DISTINCT q) > 1, stddev_samp(q), NULL) AS spread
    FROM {monthly_values}
    WHERE in_baseline
    GROUP BY ALL
) USING (river_id, month_of_year)
