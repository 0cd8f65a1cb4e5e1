-- uses: clean_credit_values
SELECT
    cleaned.fecha,
    count(*) AS source_rows,
    count(*) FILTER (latitud IS NOT NULL AND longitud IS NOT NULL) AS with_position,
    (cleaned.fecha IN ('2025-11-30', '2025-12-31', '2026-01-31')) IS TRUE AS is_due
FROM credit_snapshots JOIN clean_credit_values AS cleaned USING (extract_row)
GROUP BY cleaned.fecha
