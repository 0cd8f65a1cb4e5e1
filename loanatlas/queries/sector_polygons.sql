-- uses: source_polygons
SELECT * EXCLUDE (origin) FROM source_polygons WHERE origin = 'primary'
