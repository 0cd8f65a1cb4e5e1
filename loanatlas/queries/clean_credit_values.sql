-- uses: signed_amounts
WITH amounts AS (
    SELECT
        extract_row,
        max(amount) FILTER (field = 'mora') AS owed,
        max(amount) FILTER (field = 'capital_concedido') AS granted
    FROM signed_amounts
    WHERE amount > 0
    GROUP BY extract_row
), typed AS (
    SELECT *, upper(regexp_replace(kpi, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS status
    FROM credit_snapshots
)
SELECT
    extract_row,
    coalesce(owed, 0) AS mora,
    coalesce(granted, 0) AS capital_concedido,
    CASE
        WHEN status = 'SANA' THEN 'Sana'
        WHEN status IN ('COLOCACION', 'COLOCACIÓN') THEN 'Colocación'
        WHEN status = 'MORA31_60D' THEN 'Mora31_60D'
        WHEN status IN ('MORA61_90D', 'MAYOR_90') THEN 'Mora61_90D'
        WHEN status = 'CASTIGADO' THEN 'Castigado'
        ELSE status
    END AS kpi,
    CASE
        WHEN regexp_full_match(fecha, '\d\d/\d\d/\d{4}') THEN try_strptime(fecha, '%d/%m/%Y')
        WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') THEN try_strptime(fecha, '%Y-%m-%d')
    END::DATE AS fecha
FROM typed LEFT JOIN amounts USING (extract_row)
