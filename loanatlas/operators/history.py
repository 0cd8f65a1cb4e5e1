"""Track changes in clients and branches across monthly closings.

The client history has one row per client and closing, so a window partition over a client, or over
a branch's monthly totals, never holds more rows than there are closings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions import risk, statuses
from loanatlas.functions.dates import shift_month_end
from loanatlas.functions.geo import ROW_POSITION, Point, haversine_m
from loanatlas.functions.numbers import exceeds, null_to_zero, slope, snap_to_zero
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns
from loanatlas.operators.dbscan import DensityParams
from loanatlas.scratch import materialize_with_metrics


def compute_status_transitions(history: DataFrame) -> DataFrame:
    """Aggregate status transitions between consecutive closings, including entries and exits."""
    status = "coalesce(kpi, 'unknown')"
    # Emit each row twice: as the source of one transition and the target of the previous one.
    stack_expr = f"""stack(2,
        fecha, {status}, NULL, capital_concedido,
        {shift_month_end("fecha", -1)}, NULL, {status}, 0D
    ) AS (fecha, from_kpi, to_kpi, capital)"""
    status_cols = ("from_kpi", "to_kpi")
    status_aggs = {name: f"coalesce(max({name}), 'absent')" for name in status_cols}
    both_loaded = " AND ".join(
        f"any({name} != 'absent') OVER (PARTITION BY fecha)" for name in status_cols
    )
    share = "clientes / sum(clientes) OVER (PARTITION BY fecha, from_kpi)"
    return (
        history.selectExpr("dpi", stack_expr)
        .groupBy("fecha", "dpi")
        .agg(*to_aliased_columns(**status_aggs, held="sum(capital)"))
        .groupBy("fecha", *status_cols)
        .agg(*to_aliased_columns(clientes="count(*)", capital_total="sum(held)"))
        .selectExpr("*", *to_select_exprs(both_loaded=both_loaded, share=share))
        .filter("both_loaded")
        .drop("both_loaded")
    )


def compute_arrears_trends(history: DataFrame) -> DataFrame:
    """Compute each branch's arrears rate per closing, its change and rolling three-month trend."""

    def lag_arrears_rate(months: int) -> str:
        return f"""max(tasa_mora) OVER (
            PARTITION BY cod_sucursal ORDER BY year(fecha) * 12 + month(fecha)
            RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING
        )"""

    largest_change = "greatest(abs(tasa_mora - previous), abs(previous - oldest))"
    return (
        history.filter("cod_sucursal IS NOT NULL")
        .groupBy("cod_sucursal", "fecha")
        .agg(*to_aliased_columns(**risk.CLIENT_COUNT, **risk.ARREARS_RATE))
        .selectExpr(
            "*",
            *to_select_exprs(previous=lag_arrears_rate(1), oldest=lag_arrears_rate(2)),
        )
        .selectExpr(
            *("cod_sucursal", "fecha", "clientes"),
            *to_select_exprs(
                tasa_mora=snap_to_zero("tasa_mora"),
                cambio=snap_to_zero("tasa_mora - previous"),
                tendencia_mora=snap_to_zero(slope("oldest", "previous", "tasa_mora")),
                flag_volatil=exceeds(largest_change, risk.VOLATILITY_THRESHOLD),
            ),
        )
    )


def compute_cohorts(history: DataFrame) -> DataFrame:
    """Compute retention and status counts per closing for cohorts keyed by first closing."""
    count_exprs = {
        "active": f"count_if(NOT kpi <=> '{statuses.FORMER}')",
        **risk.ARREARS_COUNT,
        "castigados": risk.STATUS_COUNTS["castigado"],
    }
    cohort_counts, metrics = materialize_with_metrics(
        history.selectExpr("*", "min(fecha) OVER (PARTITION BY dpi) AS cohort")
        .groupBy("cohort", "fecha")
        .agg(*to_aliased_columns(clients="count(*)", **count_exprs)),
        closings="collect_set(string(fecha))",
    )
    closing_dates = F.explode(F.lit(list(metrics["closings"])).cast("array<date>"))
    return (
        cohort_counts.filter("fecha = cohort")
        .selectExpr("cohort", "clients AS cohort_size")
        .withColumn("fecha", closing_dates)
        .filter("fecha >= cohort")
        .join(cohort_counts, ["cohort", "fecha"], "left")
        .selectExpr(
            *("cohort", "fecha", "cohort_size"),
            *to_select_exprs(**{name: null_to_zero(name) for name in count_exprs}),
            f"{null_to_zero('active')} / cohort_size AS retention",
        )
    )


def detect_moves(
    history: DataFrame, threshold_m: float = DensityParams().radius_m
) -> DataFrame:
    """Find the closings where a client is over ``threshold_m`` from their last known position."""
    previous = """lag(struct(fecha, latitud, longitud, cod_promotor))
        OVER (PARTITION BY dpi ORDER BY fecha)"""
    previous_position = Point("previous.longitud", "previous.latitud")
    return (
        history.filter("tiene_coordenadas")
        .selectExpr("*", f"{previous} AS previous")
        .selectExpr(
            *("dpi", "fecha"),
            *to_select_exprs(
                previous_fecha="previous.fecha",
                distance_m=haversine_m(previous_position, ROW_POSITION),
                promoter_changed="NOT previous.cod_promotor <=> cod_promotor",
            ),
        )
        .filter(f"distance_m > {threshold_m}")
    )
