-- uses: assigned_clients
SELECT
    fecha,
    cod_sucursal,
    count(*) AS clientes,
    count(*) FILTER (route = 'polygon') AS by_polygon,
    count(*) FILTER (route = 'code') AS by_code,
    count(*) FILTER (route = 'none' AND tiene_coordenadas) AS outside,
    count(*) FILTER (route = 'none' AND NOT tiene_coordenadas) AS unmatched_code,
    (by_polygon + by_code) / clientes AS assigned_share,
    coalesce(sum(capital_concedido) FILTER (route = 'none'), 0) AS unassigned_capital
FROM assigned_clients
GROUP BY fecha, cod_sucursal
