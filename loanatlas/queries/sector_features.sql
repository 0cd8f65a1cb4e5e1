-- uses: source_polygons, promoter_refresh
SELECT
    (SELECT min(layer_id) FROM map_layers WHERE layer_name = 'Sectores-Promotor') AS layer_id,
    row_number() OVER (PARTITION BY origin ORDER BY gforms, page_no, slot) - 1 AS feature_index,
    gforms, promotor, nom_sector, method, corners, area, tipo_promotor, estado,
    wkt AS geometry,
    json_object(
        'GFORMS', gforms, 'PROMOTOR', promotor, 'NOMINA', nomina, 'SUCURSAL', sucursal,
        'No_SUC', cod_sucursal, 'REGION', region, 'No_REGIÓN', cod_region, 'DISTRITO', distrito,
        'NO_DISTRIT', cod_distrito, 'NOM_SECTOR', nom_sector, 'TIPO_SECTO', id_tiposec,
        'TIPO_PROMOTOR', tipo_promotor, 'COD_TIPO_PROM', cod_tipo_promomtor, 'ESTADO', estado,
        'SECTOR_DESC', sector_descripcion, 'DEPTO', depto, 'MUNICIPIO', municipio
    )::VARCHAR AS properties,
    origin AS data_source
FROM source_polygons LEFT JOIN promoter_refresh ON cod_promotor = gforms
WHERE 'Sectores-Promotor' IN (SELECT layer_name FROM map_layers)
