WITH regions AS (
    SELECT vpu FROM river_network UNION SELECT vpu FROM grid_weights UNION SELECT vpu FROM channel_states
), counted AS (
    SELECT vpu, count(river_id) AS river_count,
        count(river_id) FILTER (if(isnan(k_s + x), NULL, k_s + x) IS NULL) AS bad_params,
        (SELECT count(*) FROM grid_weights WHERE grid_weights.vpu = regions.vpu) AS weight_rows,
        (SELECT max(site) FROM {current_snapshots} saved WHERE saved.vpu = regions.vpu) AS state_site,
        count(river_id) - count(q) AS unstarted_rivers
    FROM regions LEFT JOIN {starting_flows} USING (vpu)
    GROUP BY vpu
)
SELECT *, river_count > 0 AND weight_rows > 0 AND bad_params = 0 AND unstarted_rivers = 0 AS ok FROM counted
