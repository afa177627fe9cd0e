WITH peaks AS (
    SELECT vpu, river_id, first(step_time ORDER BY q DESC, step_time) AS peak_time, max(q) AS peak_q
    FROM {effective_staged}
    WHERE q IS NOT NULL
    GROUP BY ALL
), normals AS (
    SELECT river_id, avg(q) AS normal_q FROM {monthly_values} WHERE in_baseline GROUP BY ALL HAVING normal_q > 0
)
SELECT vpu, (row_number() OVER (PARTITION BY vpu ORDER BY peak_q / normal_q DESC, river_id))::INT AS peak_rank,
    river_id, peak_time, peak_q, normal_q, peak_q / normal_q AS peak_ratio
FROM peaks JOIN normals USING (river_id)
QUALIFY peak_rank <= 10
