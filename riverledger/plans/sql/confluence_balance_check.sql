WITH rivers AS (
    SELECT river_id, vpu, next_id, avg(q) AS normal_q
    FROM {river_links} JOIN {monthly_values} USING (river_id)
    WHERE in_baseline AND q IS NOT NULL
    GROUP BY ALL
)
SELECT river.river_id, river.vpu, count(*) AS tributary_count, sum(above.normal_q) AS tributary_q, river.normal_q,
    1 - river.normal_q / tributary_q AS lost_share
FROM rivers river JOIN rivers above ON above.next_id = river.river_id
GROUP BY river.river_id, river.vpu, river.normal_q
HAVING tributary_q > 0 AND lost_share > 0.05
