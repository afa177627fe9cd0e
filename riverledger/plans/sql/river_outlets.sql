WITH RECURSIVE traced AS (
    SELECT river_id, vpu, river_id AS outlet_id, 0 AS hop_count, if(isnan(k_s), NULL, k_s) AS travel_s
    FROM {river_links}
    WHERE next_id IS NULL
    UNION ALL
    SELECT above.river_id, above.vpu, outlet_id, hop_count + 1, travel_s + if(isnan(k_s), NULL, k_s)
    FROM traced JOIN {river_links} above ON above.next_id = traced.river_id
)
SELECT *, count(*) OVER (PARTITION BY outlet_id) AS tree_size FROM traced
