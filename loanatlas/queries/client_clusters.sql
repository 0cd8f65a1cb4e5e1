-- uses: labelled_points
SELECT gforms, dpi, cluster_id, role FROM labelled_points
