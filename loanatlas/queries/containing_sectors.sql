-- uses: cleaned_loans, sector_edges
-- Every sector that strictly contains a loan's position, by winding number.
WITH positions AS (
    SELECT DISTINCT
        latitud, longitud, round(longitud * 1e9)::HUGEINT AS px, round(latitud * 1e9)::HUGEINT AS py
    FROM cleaned_loans
    WHERE tiene_coordenadas
), boxes AS (
    SELECT gforms, min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north
    FROM sector_edges
    GROUP BY gforms
), sides AS (
    SELECT *, dx * (py - y) - dy * (px - x) AS side
    FROM positions
    JOIN boxes ON px BETWEEN west AND east AND py BETWEEN south AND north
    JOIN sector_edges USING (gforms)
)
SELECT latitud, longitud, gforms
FROM sides
GROUP BY ALL
HAVING count(*) FILTER (y <= py AND py < y + dy AND side > 0)
        != count(*) FILTER (y + dy <= py AND py < y AND side < 0)
    AND NOT bool_or(side = 0 AND (x - px) * (x + dx - px) + (y - py) * (y + dy - py) <= 0)
