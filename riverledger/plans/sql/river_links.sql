-- The network with the river that each river drains into; null at outlets.
SELECT river.*, below.river_id AS next_id
FROM river_network river
LEFT JOIN river_network below ON below.river_id = river.downstream_id AND below.vpu = river.vpu
