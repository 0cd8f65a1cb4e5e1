-- uses: assigned_clients, sector_polygons
SELECT
    fecha, dpi, route, gforms, s.promotor, s.sucursal, s.region, s.distrito,
    s.cod_sucursal, s.cod_region, s.cod_distrito, s.nom_sector
FROM assigned_clients LEFT JOIN sector_polygons AS s USING (gforms)
