-- uses: polygon_edges
SELECT gforms, x, y, dx, dy FROM polygon_edges WHERE origin = 'primary' AND gforms > 0
