SELECT cod_sucursal, latitud, longitud
FROM agencies
WHERE tipo = 1 AND cod_sucursal IS NOT NULL
    AND latitud BETWEEN 13.7 AND 17.8 AND longitud BETWEEN -92.3 AND -88.2
