-- uses: clean_coordinates, clean_credit_values
SELECT *
FROM (
    SELECT * EXCLUDE (latitud, longitud, mora, capital_concedido, kpi, fecha) FROM credit_snapshots
)
JOIN clean_coordinates USING (extract_row)
JOIN clean_credit_values USING (extract_row)
