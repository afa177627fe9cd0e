SELECT river_id, vpu, state_time, site, q
FROM {dated_snapshots} JOIN river_network USING (vpu, ordinal)
WHERE site IN ('local', 'published') AND state_time IS NOT NULL AND q IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY river_id ORDER BY state_time DESC, site = 'published' DESC) = 1
