WITH held AS (
    SELECT river_id, step_time::DATE AS month_start, q AS published_q, time_chunk
    FROM {published_values} WHERE store_name = 'monthly'
)
SELECT river_id, month_start,
    CASE WHEN time_chunk IS NULL THEN 'lacking'
         WHEN in_baseline IS NULL THEN 'extra'
         WHEN time_chunk != 0 AND q IS DISTINCT FROM published_q THEN 'changed' END AS difference,
    q AS working_q, published_q
FROM {monthly_values} FULL JOIN held USING (river_id, month_start)
WHERE difference IS NOT NULL
