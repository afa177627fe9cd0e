-- The network with each river's flow in its region's published snapshot, else in its local one.
SELECT river_network.*, site, q
FROM river_network
LEFT JOIN (SELECT vpu, max(site) AS site FROM {current_snapshots} GROUP BY vpu) USING (vpu)
LEFT JOIN {current_snapshots} USING (vpu, site, ordinal)
