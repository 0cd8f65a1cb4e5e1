-- uses: shown_clients
SELECT layer_name, count(dpi) AS features
FROM unnest(
    ['ClientesSanos', 'ClientesCastigo', 'ClientesMora', 'ExClientes', 'ClientesColocacion']
) AS layers(layer_name)
LEFT JOIN shown_clients USING (layer_name)
GROUP BY layer_name
