-- uses: source_vertices, ring_verdicts
SELECT
    gforms,
    count(*) AS source_rows,
    count(*) FILTER (NOT usable) AS unusable_rows,
    coalesce(any_value(ring_points), 0) AS ring_points,
    any_value(was_closed) IS TRUE AS was_closed,
    coalesce(any_value(verdict), 'degenerate') AS verdict
FROM source_vertices LEFT JOIN ring_verdicts USING (origin, gforms)
WHERE origin = 'primary'
GROUP BY gforms
