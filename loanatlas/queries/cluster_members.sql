-- uses: assigned_clients, client_clusters
SELECT *, CASE month(fecha) WHEN 11 THEN 'm1' WHEN 12 THEN 'm2' ELSE 'm3' END AS mes
FROM assigned_clients JOIN client_clusters USING (gforms, dpi)
WHERE route = 'polygon' AND cluster_id >= 0
