-- Each readable amount of the credit source, negative ones included.
WITH trimmed AS (
    SELECT extract_row, field, regexp_replace(raw, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        AS digits
    FROM (
        UNPIVOT (SELECT extract_row, mora, capital_concedido FROM credit_snapshots)
        ON mora, capital_concedido INTO NAME field VALUE raw
    )
)
SELECT extract_row, field, try_cast(digits AS DOUBLE) AS amount
FROM trimmed
WHERE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(amount)
