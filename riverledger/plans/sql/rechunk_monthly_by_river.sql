SELECT river_id, (row_number() OVER (ORDER BY river_id) - 1) // 250 AS river_chunk, count(*)::INT AS month_count,
    list(month_start ORDER BY month_start) AS month_starts, list(q ORDER BY month_start) AS q_values
FROM {monthly_values}
GROUP BY river_id
