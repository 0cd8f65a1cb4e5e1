-- uses: ring_edges, ring_verdicts
WITH RECURSIVE loose AS (
    SELECT origin, gforms, list({'x': x, 'y': y, 'lon': lon, 'lat': lat} ORDER BY x, y) AS positions
    FROM ring_edges JOIN ring_verdicts USING (origin, gforms)
    WHERE verdict = 'crossed'
    GROUP BY origin, gforms
), hull AS (
    -- Gift wrapping: the next corner is the farthest position that has no other to its right.
    SELECT origin, gforms, positions, 1 AS i, positions[1] AS a FROM loose
    UNION ALL
    SELECT origin, gforms, positions, i + 1, list_reduce(positions, lambda b, c: if(
        [
            (b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x),
            abs(b.x - a.x) + abs(b.y - a.y) - abs(c.x - a.x) - abs(c.y - a.y)
        ] < [0, 0], c, b
    )) AS next
    FROM hull
    WHERE next != positions[1]
), corners AS (
    SELECT origin, gforms, 'hull' AS method, i, a.lon, a.lat, a.x, a.y FROM hull
    UNION ALL
    SELECT origin, gforms, 'ring', i, lon, lat, x, y
    FROM ring_edges JOIN ring_verdicts USING (origin, gforms)
    WHERE verdict = 'simple'
)
SELECT
    *,
    coalesce(lead(x) OVER ring, first(x) OVER ring) - x AS dx,
    coalesce(lead(y) OVER ring, first(y) OVER ring) - y AS dy
FROM corners
WINDOW ring AS (PARTITION BY origin, gforms ORDER BY i)
