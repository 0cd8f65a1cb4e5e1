-- uses: credit_refresh, containing_sectors, sector_edges
WITH lowest AS (
    SELECT latitud, longitud, min(gforms) AS containing FROM containing_sectors GROUP BY ALL
)
SELECT
    credit_refresh.*,
    if(tiene_coordenadas, containing, coded) AS gforms,
    CASE WHEN gforms IS NULL THEN 'none' WHEN tiene_coordenadas THEN 'polygon' ELSE 'code' END
        AS route
FROM credit_refresh
LEFT JOIN lowest USING (latitud, longitud)
LEFT JOIN (SELECT DISTINCT gforms AS coded FROM sector_edges) ON coded = cod_promotor
