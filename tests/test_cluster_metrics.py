import math
import re

import pytest
from pytest import approx

from loanatlas.functions import risk
from loanatlas.functions.sql import to_column_map
from loanatlas.operators import cluster_metrics as metrics
from tests.tables import make_df, collect_sorted

MONTHLY_SCHEMA = """
    gforms BIGINT, cluster_id BIGINT, mes STRING,
    clientes BIGINT, tasa_mora DOUBLE, capital_total DOUBLE
"""
TREND_COLUMNS = (
    "tendencia_mora",
    "cambio_maximo_mora",
    "flag_volatil",
    "tasa_retencion",
    "tasa_churn",
)


def compute_trends(spark, *clusters):
    """Compute trends for clusters given as {month: (client count, arrears rate)}."""
    rows = [
        (1, cluster_id, month, *values, 100.0)
        for cluster_id, months in enumerate(clusters)
        for month, values in months.items()
    ]
    trend_rows = collect_sorted(
        metrics.with_trends(make_df(spark, MONTHLY_SCHEMA, rows)),
        "cluster_id",
        *TREND_COLUMNS,
    )
    return [row[1:] for row in trend_rows]


def test_trends_preserve_month_positions_when_cluster_has_missing_month(spark):
    assert compute_trends(
        spark,
        {"m1": (10, 0.1), "m2": (20, 0.4), "m3": (12, 0.3)},
        {"m1": (10, 0.1), "m3": (30, 0.3)},
        {"m1": (10, 0.3), "m2": (10, 0.4)},
        {"m3": (5, 0.2)},
    ) == [
        (approx(0.1), approx(0.3), True, approx(0.8), approx(0.2)),
        (approx(0.1), None, False, 1, 0),
        (approx(0.1), approx(0.1), False, 0, 1),
        (0, None, False, 0, 1),
    ]


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        ({"m1": (10, 0.1), "m3": (5, 0.3)}, (approx(0.2), approx(0.2), True, 0.5, 0.5)),
        ({"m1": (10, 0.1), "m2": (5, 0.1 + 1e-12)}, (0, 0, False, 0, 0)),
        ({"m3": (10, 0.1)}, (0, 0, False, 0, 0)),
    ],
)
def test_trends_skip_months_missing_from_all_clusters(spark, months, expected):
    assert compute_trends(spark, months) == [expected]


def test_risk_thresholds_are_exclusive(spark):
    cases = [
        ({"mora1_30": 1, "tasa_mora": 0.10, "mora_total": 10_000}, "SANO", "BAJO"),
        ({"tasa_mora": 0.9}, "SANO", "BAJO"),
        ({"mora31_60": 1, "mora_total": 10_000.01, "castigado": 30}, "MORA", "MEDIO"),
        ({"mora61_90": 1, "tasa_mora": 0.1 + 0.2}, "MORA", "ALTO"),
        ({"mora61_90": 1, "tasa_mora": 0.31}, "MORA", "CRITICO"),
        ({"castigado": 3}, "SANO", "BAJO"),
        ({"castigado": 3, "clientes": 29, "colocacion": 9}, "CASTIGOS", "MEDIO"),
        ({"castigado": 20}, "CASTIGOS", "ALTO"),
        ({"castigado": 21}, "CASTIGOS", "CRITICO"),
        ({"colocacion": 5}, "COLOCACION", "OPORTUNIDAD ALTA"),
        ({"colocacion": 5, "clientes": 34}, "SANO", "BAJO"),
        ({"colocacion": 6, "clientes": 40}, "COLOCACION", "OPORTUNIDAD"),
        ({"colocacion": 6, "clientes": 75}, "COLOCACION", "CRECIMIENTO"),
        (dict.fromkeys(metrics.CLUSTER_METRICS), "SANO", "BAJO"),
    ]
    defaults = dict.fromkeys(metrics.CLUSTER_METRICS, 0) | {"clientes": 30}
    rows = [
        defaults | overrides | {"id": case_id}
        for case_id, (overrides, *_) in enumerate(cases)
    ]
    clusters_df = make_df(spark, ", ".join(f"{name} DOUBLE" for name in rows[0]), rows)
    actual = collect_sorted(
        clusters_df.withColumns(to_column_map(**risk.classify_risk())),
        "id",
        *risk.classify_risk(),
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_circle_starts_east_of_earliest_centroid_and_runs_clockwise(spark):
    monthly_df = make_df(
        spark,
        "gforms INT, cluster_id INT, mes STRING, centroid_lat DOUBLE, centroid_lon DOUBLE",
        [(1, 0, "m3", 16.0, -91.0), (1, 0, "m2", 15.0, -90.0)],
    )
    circles_df = metrics.with_circles(metrics.pivot_by_month(monthly_df))
    [(wkt, radius)] = collect_sorted(circles_df, "geometria", "radio_metros")
    vertices = [
        (float(lon) + 90, float(lat) - 15)
        for lon, lat in re.findall(r"([-\d.]+) (\S+\d)", wkt)
    ]
    angles = [-step * math.pi / 32 for step in range(65)]
    assert vertices == [
        approx((9e-4 * math.cos(a), 9e-4 * math.sin(a)), abs=1e-11) for a in angles
    ]
    assert vertices[0] == vertices[-1]
    assert radius == 99.9
