WITH RECURSIVE trapped AS (
    SELECT * FROM {river_links} ANTI JOIN {river_outlets} USING (river_id)
), reached AS (
    SELECT river_id, next_id AS through_id FROM trapped
    UNION
    SELECT reached.river_id, next_id FROM reached JOIN trapped ON trapped.river_id = through_id
)
SELECT river.river_id, river.vpu,
    CASE WHEN coalesce(river.downstream_id, -1) = -1 THEN 'outlet'
         WHEN below.vpu IS NULL THEN 'unknown'
         WHEN below.vpu != river.vpu THEN 'other_region' ELSE 'inside' END AS link_type,
    CASE WHEN river.river_id IN (SELECT river_id FROM reached WHERE river_id = through_id) THEN 'on_cycle'
         WHEN river.river_id IN (SELECT river_id FROM trapped) THEN 'above_cycle' ELSE 'drains' END AS path_type
FROM river_network river LEFT JOIN river_network below ON below.river_id = river.downstream_id
