-- uses: assigned_clients, sector_edges, promoter_refresh
SELECT
    gforms,
    cod_promotor,
    CASE
        WHEN cod_promotor IS NULL THEN 'missing'
        WHEN cod_promotor IN (SELECT gforms FROM sector_edges) THEN 'other_sector'
        WHEN cod_promotor IN (SELECT cod_promotor FROM promoter_refresh) THEN 'catalogue_only'
        ELSE 'unknown'
    END AS code_state,
    count(*) AS clientes,
    sum(mora) AS mora_total,
    sum(capital_concedido) AS capital_total
FROM assigned_clients
WHERE fecha = '2026-01-31' AND route = 'polygon' AND cod_promotor IS DISTINCT FROM gforms
GROUP BY gforms, cod_promotor
