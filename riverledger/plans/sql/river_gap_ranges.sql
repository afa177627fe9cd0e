SELECT store_name, river_id, lag(step_time) OVER river + step AS gap_start, step_time - step AS gap_end,
    step_number - lag(step_number) OVER river - 1 AS gap_steps, lag(q) OVER river AS q_before, q AS q_after
FROM {store_values}
WHERE q IS NOT NULL
WINDOW river AS (PARTITION BY store_name, river_id ORDER BY step_time)
QUALIFY gap_steps > 0
