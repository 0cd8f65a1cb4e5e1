-- uses: labelled_points
SELECT gforms, dpi, fecha, latitud, longitud, neighbours, role = 'core' AS is_core
FROM labelled_points
