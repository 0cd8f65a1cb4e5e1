WITH lines AS (
    -- In Latin-1 each byte is its own code point.
    SELECT array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''
    ) AS line
    FROM sector_csv_lines
), records AS (
    SELECT [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS fields
    FROM lines
    WHERE trim(line, ' ' || chr(9)) != ''
), numbers AS (
    SELECT
        fields,
        [trim(field, ' ' || chr(9)) FOR field IN fields] AS unpadded,
        [regexp_extract(field, '^[+-]?[0-9]+$') FOR field IN unpadded] AS whole,
        [
            try_cast(
                regexp_extract(field, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DOUBLE
            )
            FOR field IN unpadded
        ] AS plain
    FROM records
    WHERE lower(fields[1]) IS DISTINCT FROM 'gforms'
)
SELECT
    try_cast(whole[1] AS BIGINT) AS gforms,
    try_cast(whole[2] AS BIGINT) AS id_sector,
    if(isfinite(plain[3]), plain[3], NULL) AS lon,
    if(isfinite(plain[4]), plain[4], NULL) AS lat,
    fields[5] AS promotor,
    fields[6] AS nomina,
    fields[7] AS sucursal,
    fields[8] AS cod_sucursal,
    fields[9] AS region,
    fields[10] AS cod_region,
    fields[11] AS distrito,
    fields[12] AS cod_distrito,
    fields[13] AS nom_sector,
    fields[14] AS id_tiposec
FROM numbers
