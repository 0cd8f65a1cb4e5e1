-- uses: assigned_clients
SELECT gforms, dpi, fecha, latitud, longitud
FROM assigned_clients
WHERE route = 'polygon'
QUALIFY fecha = max(fecha) OVER (PARTITION BY gforms, dpi)
