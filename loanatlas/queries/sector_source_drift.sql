-- uses: source_polygons
SELECT
    gforms,
    if(today.origin = 'primary' AND export.origin = 'csv', 'both',
        'only_' || coalesce(today.origin, export.origin)) AS presence,
    today.corners AS primary_corners,
    export.corners AS csv_corners,
    today.area AS primary_area,
    export.area AS csv_area,
    if(presence = 'both', upper(today.promotor) IS DISTINCT FROM upper(export.promotor), NULL)
        AS promoter_changed
FROM (FROM source_polygons WHERE origin = 'primary') AS today
FULL JOIN (FROM source_polygons WHERE origin = 'csv') AS export USING (gforms)
