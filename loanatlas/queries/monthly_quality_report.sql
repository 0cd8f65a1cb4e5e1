-- uses: latest_month
SELECT 'null_count' AS metric, column_name, (SELECT count(*) FROM latest_month) - filled AS value
FROM (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (extract_row))) FROM latest_month)
    ON COLUMNS(*) INTO NAME column_name VALUE filled
)
UNION ALL
SELECT 'duplicate_dpis', 'dpi', count(*) - count(DISTINCT [dpi]) FROM latest_month
UNION ALL
SELECT 'negative_values', 'mora', count(*) FROM latest_month WHERE mora < 0
UNION ALL
SELECT 'negative_values', 'capital_concedido', count(*) FROM latest_month
WHERE capital_concedido < 0
UNION ALL
SELECT 'total_records', 'all', count(*) FROM latest_month
UNION ALL
SELECT 'coordinate_outliers', 'all', count(*) FROM latest_month
WHERE latitud NOT BETWEEN 13.7 AND 17.8 OR longitud NOT BETWEEN -92.3 AND -88.2
