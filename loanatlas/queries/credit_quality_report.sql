-- uses: cleaned_loans, signed_amounts
WITH typed AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (extract_row))) FROM credit_snapshots)
    ON COLUMNS(*) INTO NAME column_name VALUE filled
), readable AS (
    UNPIVOT (SELECT count(COLUMNS('^(latitud|longitud|fecha)$')) FROM cleaned_loans)
    ON COLUMNS(*) INTO NAME column_name VALUE understood
), amounts AS (
    SELECT column_name, count(amount) AS understood, count(*) FILTER (amount < 0) AS negative
    FROM unnest(['mora', 'capital_concedido']) AS fields(column_name)
    LEFT JOIN signed_amounts ON field = column_name
    GROUP BY column_name
)
SELECT
    'null_count' AS metric, column_name, (SELECT count(*) FROM credit_snapshots) - filled AS value
FROM typed
UNION ALL
SELECT 'unreadable', column_name, filled - understood
FROM typed JOIN (FROM readable UNION ALL BY NAME FROM amounts) USING (column_name)
UNION ALL
SELECT 'negative_values', column_name, negative FROM amounts
UNION ALL
SELECT 'unknown_status', 'kpi', count(*) FROM cleaned_loans
WHERE kpi NOT IN
    ('Sana', 'Colocación', 'MORA1_30D', 'Mora31_60D', 'Mora61_90D', 'Castigado', 'EXCLIENTE')
UNION ALL
SELECT 'duplicate_dpis', 'dpi', count(*) - count(DISTINCT (dpi, fecha)) FROM cleaned_loans
UNION ALL
SELECT 'total_records', 'all', count(*) FROM credit_snapshots
UNION ALL
SELECT 'coordinate_outliers', 'all', count(*) FROM cleaned_loans
WHERE latitud NOT BETWEEN 13.7 AND 17.8 OR longitud NOT BETWEEN -92.3 AND -88.2
