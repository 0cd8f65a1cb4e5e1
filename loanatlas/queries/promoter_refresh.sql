WITH cells AS (
    FROM (SELECT page_no, COLUMNS('_m\d+$')::VARCHAR FROM promoter_wide)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('_m\d+$')))
), slots AS (
    SELECT
        page_no,
        regexp_extract(heading, '\d+$')::INT AS slot,
        map_from_entries(list((regexp_replace(heading, '_m\d+$', ''), cell))) AS fields
    FROM cells
    GROUP BY ALL
)
SELECT
    page_no,
    slot,
    fields['cod_promotor']::BIGINT AS cod_promotor,
    fields['nombre_promotor'] AS nombre_promotor,
    fields['tipo_promotor'] AS tipo_promotor,
    fields['cod_tipo_promomtor']::INT AS cod_tipo_promomtor,
    fields['estado'] AS estado,
    fields['sector_descripcion'] AS sector_descripcion,
    fields['depto'] AS depto,
    fields['municipio'] AS municipio
FROM slots
