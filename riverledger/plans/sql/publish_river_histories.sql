WITH working AS (
    SELECT river_id, month_start, q, false AS is_new FROM {monthly_values}
    UNION ALL
    SELECT river_id, month_start, q, true FROM {update_monthly_stores}
), held AS (
    SELECT river_id, step_time::DATE AS month_start, q AS held_q, time_chunk
    FROM {published_values} WHERE store_name = 'monthly'
), months AS (
    SELECT *, is_new IS NOT NULL AND (time_chunk IS NULL OR time_chunk != 0 AND q IS DISTINCT FROM held_q) AS is_sent
    FROM working FULL JOIN held USING (river_id, month_start)
)
SELECT river_id,
    (count(*) FILTER (NOT is_new AND time_chunk IS NULL))::INT AS lacking_months,
    (count(*) FILTER (is_new IS NOT FALSE AND time_chunk IS NOT NULL))::INT AS extra_months,
    (count(*) FILTER (NOT is_new AND time_chunk IS NOT NULL AND is_sent))::INT AS changed_months,
    (count(*) FILTER (is_sent))::INT AS sent_months,
    count(*)::INT AS month_count, max(month_start) AS last_month, avg(if(is_sent, q, held_q)) AS mean_q
FROM months
GROUP BY river_id
