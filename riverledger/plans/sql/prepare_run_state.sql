WITH regions AS (
    SELECT vpu, max(site) AS preferred, coalesce(bool_or(site = 'local'), false) AS has_local
    FROM (SELECT DISTINCT vpu FROM river_network) LEFT JOIN {current_snapshots} USING (vpu)
    GROUP BY vpu
), chosen AS (
    SELECT vpu, if(bool_and(has_local) OVER (), 'local', preferred) AS site FROM regions
)
SELECT river_id, vpu, {last_stored_hour} AS state_time, site, q
FROM river_network JOIN chosen USING (vpu) LEFT JOIN {current_snapshots} USING (vpu, site, ordinal)
