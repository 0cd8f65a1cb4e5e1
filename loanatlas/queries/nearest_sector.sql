-- uses: assigned_clients, sector_edges
WITH outside AS (
    SELECT dpi, longitud AS px, latitud AS py
    FROM assigned_clients
    WHERE fecha = '2026-01-31' AND tiene_coordenadas AND route = 'none'
), edges(gforms, x, y, dx, dy) AS (
    SELECT gforms, x / 1e9, y / 1e9, (x + dx) / 1e9 - x / 1e9, (y + dy) / 1e9 - y / 1e9
    FROM sector_edges
), measured AS (
    SELECT dpi, gforms, min(metres) AS metres
    FROM (
        SELECT
            dpi,
            gforms,
            least(greatest(((px - x) * dx + (py - y) * dy) / (dx * dx + dy * dy), 0), 1) AS along,
            sqrt((px - x - along * dx) ** 2 + (py - y - along * dy) ** 2) * 111000 AS metres
        FROM outside LEFT JOIN edges ON true
    )
    GROUP BY dpi, gforms
), tied AS (
    FROM measured QUALIFY (metres <= min(metres) OVER (PARTITION BY dpi) + 1e-6) IS NOT FALSE
)
SELECT dpi, min(gforms) AS gforms, if(min(metres) < 1e-6, 0, min(metres)) AS distance_m
FROM tied
GROUP BY dpi
