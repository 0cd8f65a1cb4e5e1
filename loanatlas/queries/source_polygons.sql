-- uses: source_vertices, polygon_edges
WITH attributes AS (
    SELECT
        origin,
        gforms,
        arg_min(promotor, (id_sector, promotor)) AS promotor,
        arg_min(nomina, (id_sector, nomina)) AS nomina,
        arg_min(sucursal, (id_sector, sucursal)) AS sucursal,
        arg_min(cod_sucursal, (id_sector, cod_sucursal)) AS cod_sucursal,
        arg_min(region, (id_sector, region)) AS region,
        arg_min(cod_region, (id_sector, cod_region)) AS cod_region,
        arg_min(distrito, (id_sector, distrito)) AS distrito,
        arg_min(cod_distrito, (id_sector, cod_distrito)) AS cod_distrito,
        arg_min(nom_sector, (id_sector, nom_sector)) AS nom_sector,
        arg_min(id_tiposec, (id_sector, id_tiposec)) AS id_tiposec
    FROM source_vertices
    WHERE usable
    GROUP BY origin, gforms
), shapes AS (
    SELECT
        origin, gforms, method,
        count(*) AS corners,
        sum(x * dy - y * dx) / 2e18 AS signed_area,
        list(lon || ' ' || lat ORDER BY i) AS drawn,
        if(signed_area > 0, drawn, list_reverse(drawn)) AS ring
    FROM polygon_edges
    GROUP BY origin, gforms, method
)
SELECT
    attributes.*, method, corners,
    abs(signed_area) AS area,
    'POLYGON ((' || array_to_string(ring || [ring[1]], ', ') || '))' AS wkt,
    4326 AS srid
FROM attributes JOIN shapes USING (origin, gforms)
