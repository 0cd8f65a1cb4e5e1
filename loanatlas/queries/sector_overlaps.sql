-- uses: sector_edges, containing_sectors, located_clients
-- Two polygons overlap if their edges cross, or else if both cover one stretch of a line of
-- latitude that runs halfway between two successive latitudes of their corners.
WITH boxes AS (
    SELECT gforms, min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north
    FROM sector_edges
    GROUP BY gforms
), pairs AS (
    SELECT a.gforms AS gforms_a, b.gforms AS gforms_b
    FROM boxes AS a JOIN boxes AS b ON a.gforms < b.gforms
        AND a.west < b.east AND b.west < a.east AND a.south < b.north AND b.south < a.north
), crossing AS (
    SELECT gforms_a, gforms_b
    FROM pairs
    JOIN sector_edges AS a ON a.gforms = gforms_a
    JOIN sector_edges AS b ON b.gforms = gforms_b
    WHERE sign(a.dx * (b.y - a.y) - a.dy * (b.x - a.x))
            * sign(a.dx * (b.y + b.dy - a.y) - a.dy * (b.x + b.dx - a.x)) < 0
        AND sign(b.dx * (a.y - b.y) - b.dy * (a.x - b.x))
            * sign(b.dx * (a.y + a.dy - b.y) - b.dy * (a.x + a.dx - b.x)) < 0
), edges AS (
    FROM (SELECT *, unnest([gforms_a, gforms_b]) AS gforms FROM pairs)
    JOIN sector_edges USING (gforms)
), lines AS (
    SELECT gforms_a, gforms_b, (y + lead(y) OVER (PARTITION BY gforms_a, gforms_b ORDER BY y)) / 2
        AS height
    FROM (SELECT DISTINCT gforms_a, gforms_b, y FROM edges)
), cuts AS (
    SELECT gforms_a, gforms_b, gforms, height, x + dx * (height - y) / dy AS cut
    FROM lines JOIN edges USING (gforms_a, gforms_b)
    WHERE (y < height) != (y + dy < height)
), overlapping AS (
    SELECT gforms_a, gforms_b
    FROM cuts
    WINDOW eastwards AS (PARTITION BY gforms_a, gforms_b, height ORDER BY cut, gforms)
    QUALIFY count(*) FILTER (gforms = gforms_a) OVER eastwards % 2 = 1
        AND count(*) FILTER (gforms = gforms_b) OVER eastwards % 2 = 1
        AND lead(cut) OVER eastwards - cut > 1e-4
    UNION
    FROM crossing
), claimed AS (
    SELECT a.gforms AS gforms_a, b.gforms AS gforms_b, capital_concedido
    FROM located_clients
    JOIN containing_sectors AS a USING (latitud, longitud)
    JOIN containing_sectors AS b USING (latitud, longitud)
)
SELECT
    gforms_a,
    gforms_b,
    count(capital_concedido) AS contested,
    coalesce(sum(capital_concedido), 0) AS contested_capital
FROM overlapping LEFT JOIN claimed USING (gforms_a, gforms_b)
GROUP BY gforms_a, gforms_b
