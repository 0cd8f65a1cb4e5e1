-- uses: cleaned_loans
WITH loans AS (
    SELECT * EXCLUDE (extract_row), min(extract_row) AS extract_row
    FROM cleaned_loans
    WHERE dpi != '' AND fecha = last_day(fecha)
    GROUP BY ALL
), statuses AS (
    SELECT fecha, dpi, kpi AS commonest
    FROM loans
    WHERE kpi IS NOT NULL
    GROUP BY fecha, dpi, kpi
    QUALIFY row_number() OVER (PARTITION BY fecha, dpi ORDER BY count(*) DESC, kpi) = 1
)
-- arg_min skips null values.
SELECT
    dpi,
    arg_min(latitud, extract_row) AS latitud,
    arg_min(longitud, extract_row) AS longitud,
    arg_min(tiene_coordenadas, extract_row) AS tiene_coordenadas,
    sum(mora) AS mora,
    sum(capital_concedido) AS capital_concedido,
    nullif(any_value(commonest), '') AS kpi,
    nullif(arg_min(nombre_del_cliente, extract_row), '') AS nombre_del_cliente,
    nullif(arg_min(departamento, extract_row), '') AS departamento,
    nullif(arg_min(municipio, extract_row), '') AS municipio,
    fecha,
    nullif(arg_min(distrito, extract_row), '') AS distrito,
    nullif(arg_min(cod_region, extract_row), '') AS cod_region,
    nullif(arg_min(region, extract_row), '') AS region,
    nullif(arg_min(cod_sucursal, extract_row), '') AS cod_sucursal,
    nullif(arg_min(sucursal, extract_row), '') AS sucursal,
    nullif(arg_min(inlat_suc, extract_row), '') AS inlat_suc,
    nullif(arg_min(finlog_suc, extract_row), '') AS finlog_suc,
    arg_min(sector, extract_row) AS sector,
    arg_min(cod_promotor, extract_row) AS cod_promotor,
    arg_min(cod_tipopromotor, extract_row) AS cod_tipopromotor,
    nullif(arg_min(tipo_promotor, extract_row), '') AS tipo_promotor,
    nullif(arg_min(tipo, extract_row), '') AS tipo,
    arg_min(fud, extract_row) AS fud,
    arg_min(producto, extract_row) AS producto,
    arg_min(subproducto, extract_row) AS subproducto,
    nullif(arg_min(programad, extract_row), '') AS programad,
    arg_min(fecha_ultima_operacion, extract_row) AS fecha_ultima_operacion,
    nullif(arg_min(i_g, extract_row), '') AS i_g,
    nullif(arg_min(tipo_negociod, extract_row), '') AS tipo_negociod,
    nullif(arg_min(sexo, extract_row), '') AS sexo,
    nullif(arg_min(etapa, extract_row), '') AS etapa,
    nullif(arg_min(tel_principal, extract_row), '') AS tel_principal,
    nullif(arg_min(tel_secundario, extract_row), '') AS tel_secundario,
    nullif(arg_min(etnia, extract_row), '') AS etnia,
    nullif(arg_min(idioma, extract_row), '') AS idioma
FROM loans LEFT JOIN statuses USING (fecha, dpi)
GROUP BY fecha, dpi
