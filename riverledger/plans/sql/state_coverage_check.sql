WITH saved AS {current_snapshots},
rivers AS (
    SELECT vpu, count(*) AS rivers, count(here.q) AS here_count, count(there.q) AS there_count,
        count(*) FILTER (here.q != there.q) AS differing
    FROM river_network
    LEFT JOIN (FROM saved WHERE site = 'local') here USING (vpu, ordinal)
    LEFT JOIN (FROM saved WHERE site = 'published') there USING (vpu, ordinal)
    GROUP BY vpu
), strays AS (
    SELECT vpu, count(*) AS strays FROM saved ANTI JOIN river_network USING (vpu, ordinal) GROUP BY vpu
)
SELECT vpu, coalesce(rivers.rivers, 0) AS river_count, coalesce(here_count, 0) AS local_values,
    coalesce(there_count, 0) AS published_values, coalesce(differing, 0) AS differing_values,
    coalesce(strays.strays, 0) AS stray_values
FROM rivers FULL JOIN strays USING (vpu)
