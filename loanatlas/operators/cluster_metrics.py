"""Per-cluster monthly metrics, trends, risk categories and map circles from labelled clients."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanatlas import schemas
from loanatlas.functions import risk
from loanatlas.functions.dates import date_literal
from loanatlas.functions.geo import (
    MAP_METRES_PER_DEGREE,
    ROW_POSITION,
    SRID,
    Point,
    centroid,
    circle_ring,
    polygon_wkt,
)
from loanatlas.functions.numbers import (
    exceeds,
    null_to_zero,
    safe_divide,
    slope,
    snap_to_zero,
    round_to_hundredths,
)
from loanatlas.functions.sql import to_select_exprs, to_column_map, to_aliased_columns
from loanatlas.operators.assignment import SectorMap
from loanatlas.operators.clusters import CLUSTER_KEY, NOISE
from loanatlas.scratch import materialize_with_metrics

MONTHS = ("m1", "m2", "m3")
CIRCLE_RADIUS_DEGREES = 0.0009
CENTRE = Point("centroid_lon", "centroid_lat")

# Aggregates over a cluster's members in one month.
FINANCIAL_METRICS = risk.CLIENT_COUNT | risk.AMOUNT_TOTALS | risk.ARREARS_RATE
CENTROID = centroid(ROW_POSITION)
CLUSTER_METRICS = FINANCIAL_METRICS | CENTROID | risk.STATUS_COUNTS


def compute_monthly_metrics(
    labelled: DataFrame,
    closings: Sequence[date],
    metrics: Mapping[str, str] = CLUSTER_METRICS,
) -> DataFrame:
    """Aggregate per cluster and month (``mes``) in which it has members; m3 is the last closing."""
    when_clauses = " ".join(
        f"WHEN {date_literal(closing)} THEN '{month}'"
        for closing, month in zip(closings, MONTHS, strict=True)
    )
    return (
        labelled.filter(f"cluster_id != {NOISE}")
        .groupBy(
            *CLUSTER_KEY, *to_aliased_columns(mes=f"CASE fecha {when_clauses} END")
        )
        .agg(*to_aliased_columns(**metrics))
    )


def pivot_by_month(monthly: DataFrame) -> DataFrame:
    """Pivot to one row per cluster with ``<metric>_<month>`` columns, null for missing months."""
    metrics = [name for name in monthly.columns if name not in (*CLUSTER_KEY, "mes")]
    pivot_exprs = to_select_exprs(
        **{
            f"{metric}_{month}": f"max(IF(mes = '{month}', {metric}, NULL))"
            for month in MONTHS
            for metric in metrics
        }
    )
    pivoted = monthly.groupBy(*CLUSTER_KEY).agg(
        *to_aliased_columns(months=f"struct({', '.join(pivot_exprs)})")
    )
    return pivoted.select(*CLUSTER_KEY, "months.*")


def build_trend_columns(months: Sequence[str]) -> dict[str, str]:
    """Build trend, volatility and retention SQL over pivoted metrics, treating ``months`` as consecutive."""

    def get_monthly_columns(metric: str) -> list[str]:
        return [f"{metric}_{month}" for month in months] + ["NULL"] * (
            len(MONTHS) - len(months)
        )

    first, second, third = get_monthly_columns("tasa_mora")
    first_change = f"abs({second} - {first})"
    second_change = f"abs({third} - {second})"
    if len(months) < 2:
        first_change = second_change = "0D"
    max_change = f"greatest({first_change}, {second_change})"
    retention = f"least({safe_divide('clientes_m3', _mean_ignoring_nulls('clientes_m1', 'clientes_m2'))}, 1D)"
    can_compute_churn = len(months) > 1 and MONTHS[-1] in months
    return {
        "tendencia_mora": snap_to_zero(slope(first, second, third)),
        "tendencia_capital": snap_to_zero(slope(*get_monthly_columns("capital_total"))),
        "tasa_cambio_mora_mensual": snap_to_zero(
            _mean_ignoring_nulls(first_change, second_change)
        ),
        "flag_volatil": exceeds(max_change, risk.VOLATILITY_THRESHOLD),
        "cambio_maximo_mora": snap_to_zero(max_change),
        "tasa_retencion": snap_to_zero(retention),
        "tasa_churn": snap_to_zero(f"1 - {retention}") if can_compute_churn else "0D",
    }


def _mean_ignoring_nulls(left: str, right: str) -> str:
    return f"coalesce(({left} + {right}) / 2, {left}, {right})"


def with_trends(monthly: DataFrame) -> DataFrame:
    """Pivot the monthly metrics and add trends, which skip months with no data for any cluster."""
    monthly, observed = materialize_with_metrics(monthly, months="collect_set(mes)")
    return pivot_by_month(monthly).selectExpr(
        "*", *to_select_exprs(**build_trend_columns(sorted(observed["months"])))
    )


def with_circles(pivoted: DataFrame) -> DataFrame:
    """Add each cluster's map circle, centred on its earliest month's centroid."""
    earliest_centroid = {
        name: f"coalesce({', '.join(f'{name}_{m}' for m in MONTHS)})"
        for name in CENTROID
    }
    circle_exprs = to_select_exprs(
        radio_metros=f"{CIRCLE_RADIUS_DEGREES * MAP_METRES_PER_DEGREE:.6f}D",
        min_lon=f"{CENTRE.lon} - {CIRCLE_RADIUS_DEGREES}D",
        max_lon=f"{CENTRE.lon} + {CIRCLE_RADIUS_DEGREES}D",
        min_lat=f"{CENTRE.lat} - {CIRCLE_RADIUS_DEGREES}D",
        max_lat=f"{CENTRE.lat} + {CIRCLE_RADIUS_DEGREES}D",
        geometria=polygon_wkt(circle_ring(CENTRE, CIRCLE_RADIUS_DEGREES)),
        srid=str(SRID),
    )
    return pivoted.selectExpr("*", *to_select_exprs(**earliest_centroid)).selectExpr(
        "*", *circle_exprs
    )


def with_classes(pivoted: DataFrame) -> DataFrame:
    """Add the risk category and impact level, based on the last month."""
    return pivoted.withColumns(to_column_map(**risk.classify_risk("_m3")))


def build_cluster_table(
    labelled: DataFrame, sector_map: SectorMap, closings: Sequence[date], run_date: date
) -> DataFrame:
    """Build the cluster table used by the map and promoters, with empty advice columns.

    Metrics are rounded to two decimals only after the clusters have been classified.
    """
    clusters = with_classes(
        with_circles(with_trends(compute_monthly_metrics(labelled, closings)))
    )
    derived_exprs = {
        "cluster_key": "concat(gforms, '_', cluster_id)",
        "clientes_mora": null_to_zero(risk.sum_arrears_counts("_m3")),
        "clientes_sanos": null_to_zero("sana_m3"),
        "clientes_colocacion": null_to_zero("colocacion_m3"),
        "clientes_castigo": null_to_zero("castigado_m3"),
        **{f"count_{month}": f"clientes_{month}" for month in MONTHS},
        "insights": "''",
        "acciones_recomendadas": "''",
        "fecha_proceso": date_literal(run_date),
    }
    schema_exprs = {
        field.name: (
            round_to_hundredths(field.name)
            if field.dataType == schemas.DOUBLE
            else field.name
        )
        for field in schemas.CLUSTERS
    }
    enriched = sector_map.describe(clusters, schemas.SECTOR_LABELS)
    return enriched.selectExpr(*to_select_exprs(**schema_exprs | derived_exprs))
