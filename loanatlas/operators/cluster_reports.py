"""Cluster quality reports, priority rankings and visit lists."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanatlas.functions import risk, statuses
from loanatlas.functions.dates import date_literal
from loanatlas.functions.geo import ROW_POSITION, planar_degrees
from loanatlas.functions.numbers import null_to_zero, round_to_hundredths
from loanatlas.functions.sql import to_select_exprs, literal, to_aliased_columns
from loanatlas.operators.assignment import SectorMap
from loanatlas.operators.cluster_metrics import (
    CENTRE,
    CENTROID,
    CIRCLE_RADIUS_DEGREES,
    FINANCIAL_METRICS,
    compute_monthly_metrics,
    pivot_by_month,
    with_circles,
    with_classes,
)
from loanatlas.operators.clusters import CLUSTER_KEY, NOISE
from loanatlas.operators.ordering import with_running_columns
from loanatlas.operators.proximity import join_within_distance
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize

# Floating-point tolerance so that a client exactly on a circle's boundary counts as inside it.
_BOUNDARY_TOLERANCE_DEGREES = 1e-13


def _rank_in(values: Sequence[str], column: str) -> str:
    return f"int(array_position(array({', '.join(map(literal, values))}), {column}))"


def classify_clusters(labelled: DataFrame, closings: Sequence[date]) -> DataFrame:
    """Return each cluster's metrics pivoted by month, with its risk category and impact level."""
    monthly = compute_monthly_metrics(
        labelled, closings, FINANCIAL_METRICS | risk.STATUS_COUNTS
    )
    return with_classes(pivot_by_month(monthly))


def compute_exact_retention(labelled: DataFrame, last_closing: date) -> DataFrame:
    """Count each cluster's retained, moved, churned and new members, and compute its retention rate.

    ``labelled`` must include all clients, even unassigned ones, to distinguish moves from churn.
    """
    is_last_closing = f"fecha = {date_literal(last_closing)}"
    return (
        labelled.selectExpr(
            "*", f"any({is_last_closing}) OVER (PARTITION BY dpi) AS still_client"
        )
        .filter(f"cluster_id != {NOISE}")
        .groupBy(*CLUSTER_KEY, "dpi", "still_client")
        .agg(
            *to_aliased_columns(
                was_member=f"any(NOT {is_last_closing})",
                is_member=f"any({is_last_closing})",
            )
        )
        .groupBy(*CLUSTER_KEY)
        .agg(
            *to_aliased_columns(
                earlier="count_if(was_member)",
                retained="count_if(was_member AND is_member)",
                elsewhere="count_if(NOT is_member AND still_client)",
                lost="count_if(NOT still_client)",
                joined="count_if(NOT was_member)",
            )
        )
        .selectExpr("*", "try_divide(retained, earlier) AS retention")
    )


def compute_circle_fit(labelled: DataFrame, closings: Sequence[date]) -> DataFrame:
    """Count last-month members inside and outside each cluster's circle, and non-members inside it."""
    monthly = compute_monthly_metrics(labelled, closings, risk.CLIENT_COUNT | CENTROID)
    circles = materialize(
        with_circles(pivot_by_month(monthly)).selectExpr(
            *CLUSTER_KEY, *CENTRE, f"{null_to_zero('clientes_m3')} AS members"
        )
    )
    positions = (
        labelled.filter(f"fecha = {date_literal(closings[-1])} AND tiene_coordenadas")
        .groupBy(
            *ROW_POSITION,
            *to_aliased_columns(own_sector="gforms", own_cluster="cluster_id"),
        )
        .agg(*to_aliased_columns(clients="count(*)"))
    )
    radius = CIRCLE_RADIUS_DEGREES + _BOUNDARY_TOLERANCE_DEGREES
    in_circle = f"{planar_degrees(CENTRE, ROW_POSITION)} <= {radius}D"
    is_member = "own_sector = gforms AND own_cluster = cluster_id"
    inside_counts = (
        join_within_distance(positions, circles, CENTRE, radius, in_circle, "inner")
        .groupBy(*CLUSTER_KEY)
        .agg(
            *to_aliased_columns(
                everyone="sum(clients)", own=f"sum(IF({is_member}, clients, 0))"
            )
        )
    )
    return circles.join(inside_counts, list(CLUSTER_KEY), "left").selectExpr(
        *CLUSTER_KEY,
        *to_select_exprs(
            members_inside=null_to_zero("own"),
            members_outside=f"members - {null_to_zero('own')}",
            others_inside=null_to_zero("everyone - own"),
        ),
    )


def rank_priority_clusters(
    classified: DataFrame, sector_map: SectorMap, top_n: int = 5
) -> DataFrame:
    """Return each branch's top non-``SANO`` clusters, ranked by impact level and then arrears.

    Spark applies the limit within each task before the shuffle, so skewed branches are not a problem.
    """
    candidates = classified.filter("categoria != 'SANO'").selectExpr(
        *CLUSTER_KEY,
        *("categoria", "nivel_impacto"),
        *to_select_exprs(
            clientes="clientes_m3", mora_total=round_to_hundredths("mora_total_m3")
        ),
    )
    order_by = f"{_rank_in(risk.IMPACT_ORDER, 'nivel_impacto')}, mora_total DESC, gforms, cluster_id"
    rank_expr = f"row_number() OVER (PARTITION BY cod_sucursal ORDER BY {order_by})"
    return (
        sector_map.describe(candidates, ["cod_sucursal"])
        .selectExpr("cod_sucursal", f"{rank_expr} AS place", *candidates.columns)
        .filter(f"place <= {top_n}")
    )


def build_visit_list(
    labelled: DataFrame, classified: DataFrame, closing: date
) -> DataFrame:
    """Rank each sector's clients in arrears at a closing date by visit priority.

    Clients closest to 90 days past due come first, then those in ``MORA`` clusters, then those
    with the largest arrears.
    """
    overdue_clients = labelled.filter(
        f"fecha = {date_literal(closing)} AND gforms IS NOT NULL"
        f" AND {statuses.in_arrears('kpi')}"
    ).selectExpr(
        *CLUSTER_KEY,
        *("dpi", "tel_principal"),
        *to_select_exprs(
            urgency=_rank_in(statuses.IN_ARREARS[::-1], "kpi"),
            mora=round_to_hundredths("mora"),
        ),
    )
    categories = classified.select(*CLUSTER_KEY, "categoria")
    order_by = ["urgency", "NOT categoria <=> 'MORA'", "-mora", "dpi"]
    return with_running_columns(
        skew_join(overdue_clients, categories, CLUSTER_KEY),
        ["gforms"],
        order_by,
        "visit_order",
    ).select(
        *("gforms", "visit_order", "dpi", "urgency", "mora", "tel_principal"),
        *("cluster_id", "categoria"),
    )
