SELECT river_id, step_time::DATE AS flow_date, avg(q) AS q, count(q)::INT AS valid_hours
FROM {effective_staged}
WHERE step_time > {last_stored_hour}
GROUP BY ALL
HAVING count(*) = 24
