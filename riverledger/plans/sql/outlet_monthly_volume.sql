SELECT vpu, month_start, count(*) AS outlet_count, all_outlets - count(*) AS silent_outlets,
    sum(q) AS q, sum(q) * day(last_day(month_start)) * 86400 AS volume_m3
FROM (SELECT river_id, vpu, count(*) OVER (PARTITION BY vpu) AS all_outlets FROM {river_links} WHERE next_id IS NULL)
JOIN {monthly_values} USING (river_id)
WHERE q IS NOT NULL
GROUP BY vpu, month_start, all_outlets
