SELECT min(layer_id) AS id FROM map_layers WHERE layer_name = 'Clusters-Creditos' AND is_active
