SELECT vpu, river_count,
    CASE WHEN cycles.vpu IS NOT NULL THEN 'cycle'
         WHEN bad_params > 0 THEN 'missing_parameters'
         WHEN weight_rows = 0 THEN 'no_weights'
         WHEN unstarted_rivers > 0 THEN 'missing_state' END AS obstacle
FROM {region_input_check}
LEFT JOIN (SELECT DISTINCT vpu FROM river_network ANTI JOIN {river_outlets} USING (river_id)) cycles USING (vpu)
WHERE river_count > 0 AND obstacle IS NOT NULL
