-- uses: cleaned_loans, containing_sectors, sector_edges
WITH lowest AS (
    SELECT latitud, longitud, min(gforms) AS containing FROM containing_sectors GROUP BY ALL
)
SELECT
    fecha,
    CASE
        WHEN tiene_coordenadas THEN containing
        WHEN cod_promotor IN (SELECT gforms FROM sector_edges) THEN cod_promotor
    END AS gforms,
    count(*) AS loans,
    count(containing) AS by_polygon,
    sum(mora) AS mora_total,
    sum(capital_concedido) AS capital_total
FROM cleaned_loans LEFT JOIN lowest USING (latitud, longitud)
WHERE fecha IS NOT NULL
GROUP BY 1, 2
