-- uses: credit_refresh
SELECT *, CASE
    WHEN kpi = 'Sana' THEN 'ClientesSanos'
    WHEN kpi = 'Castigado' THEN 'ClientesCastigo'
    WHEN kpi ILIKE 'mora%' THEN 'ClientesMora'
    WHEN kpi = 'EXCLIENTE' THEN 'ExClientes'
END AS layer_name
FROM credit_refresh
WHERE latitud != 0 AND longitud != 0
