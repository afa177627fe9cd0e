-- Every river that reaches an outlet, paired with itself and with each river that its water passes.
WITH RECURSIVE paths AS (
    SELECT river_id, vpu, river_id AS through_id, 0 AS hop_count FROM {river_outlets}
    UNION ALL
    SELECT paths.river_id, paths.vpu, links.next_id, hop_count + 1
    FROM paths JOIN {river_links} links ON links.river_id = through_id
    WHERE links.next_id IS NOT NULL
)
SELECT * FROM paths
