-- uses: credit_backfill
WITH earlier AS (
    SELECT fecha, dpi, coalesce(kpi, 'unknown') AS was, capital_concedido FROM credit_backfill
), later AS (
    SELECT fecha - day(fecha)::INT AS fecha, dpi, coalesce(kpi, 'unknown') AS now
    FROM credit_backfill
), counted AS (
    SELECT
        fecha,
        coalesce(was, 'absent') AS from_kpi,
        coalesce(now, 'absent') AS to_kpi,
        count(*) AS clientes,
        coalesce(sum(capital_concedido), 0) AS capital_total
    FROM earlier FULL JOIN later USING (fecha, dpi)
    WHERE fecha IN (SELECT fecha FROM earlier INTERSECT SELECT fecha FROM later)
    GROUP BY ALL
)
SELECT *, clientes / sum(clientes) OVER (PARTITION BY fecha, from_kpi) AS share FROM counted
