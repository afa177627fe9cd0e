SELECT * FROM (
    SELECT river_id, step_time::DATE AS flow_date, avg(q) AS q, count(q)::INT AS valid_hours
    FROM {store_values}
    WHERE store_name = 'hourly'
    GROUP BY ALL
    HAVING count(*) = 24
) ANTI JOIN {daily_values} USING (river_id, flow_date)
