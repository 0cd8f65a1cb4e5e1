"""Tests for source and portfolio reports, using small inputs and hand-computed expected values."""

import math
from datetime import date

import pytest

from loanatlas import schemas
from loanatlas.operators import features, history, households, polygons, quality
from loanatlas.operators.assignment import SectorMap
from loanatlas.queries import advice
from loanatlas.scratch import materialize
from tests.tables import (
    CLOSINGS,
    DECEMBER,
    JANUARY,
    NOVEMBER,
    timestamp_at,
    box,
    make_client,
    make_df,
    make_loans,
    collect_sorted,
    make_parquet_source,
    make_vertices,
)

SEPTEMBER = date(2025, 9, 30)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180
IN_ONE = (14.5, -90.5)
IN_TWO = (14.5, -89.5)
IN_NONE = (17.0, -90.5)


@pytest.fixture
def clients(spark):
    return lambda *rows: make_df(spark, schemas.CLIENTS, rows)


@pytest.fixture(scope="module")
def sectors(spark):
    """Build a single-region map with sectors 1 and 2, sector 3 (no clients) and the marker zone."""
    rings = {
        0: box(-93, 13, -88, 18),
        1: box(-91, 14, -90, 15),
        2: box(-90, 14, -89, 15),
    }
    rows = [
        {
            **row,
            "cod_distrito": "D",
            "cod_region": "R",
            "cod_sucursal": {1: "S"}.get(row["gforms"]),
        }
        for row in make_vertices(rings | {3: box(-91, 15, -90, 16)})
    ]
    return SectorMap.of(
        materialize(polygons.build_polygons(make_df(spark, schemas.RAW_VERTICES, rows)))
    )


@pytest.fixture(scope="module")
def assigned(spark, sectors):
    rows = [
        make_client(
            "late", IN_ONE, kpi="Mora31_60D", mora=50, cod_promotor=1, cod_sucursal="S"
        ),
        make_client("by code", kpi="Colocación", cod_promotor=1, cod_sucursal="S"),
        make_client(
            "outside", IN_NONE, capital_concedido=7, cod_promotor=1, cod_sucursal="S"
        ),
        make_client(
            "marker code", capital_concedido=3, cod_promotor=0, cod_sucursal="S"
        ),
        make_client("no capital", IN_TWO, kpi=None, mora=5, capital_concedido=0),
    ]
    return materialize(sectors.assign(make_df(spark, schemas.CLIENTS, rows)))


def test_count_by_date_merges_date_formats_and_counts_malformed_coordinates(spark):
    rows = make_loans(
        {"latitud": "", "longitud": "junk"},
        {"fecha": "2026-01-31", "latitud": "15"},
        {"fecha": "31/10/2025"},
        {"fecha": "31/02/2026", "latitud": "15", "longitud": "-90"},
        {"fecha": None},
    )
    counts_df = quality.count_by_date(
        make_df(spark, schemas.CREDIT_SNAPSHOTS, rows), CLOSINGS
    )
    assert collect_sorted(counts_df) == [
        (None, 2, 1, False),
        (date(2025, 10, 31), 1, 0, False),
        (JANUARY, 2, 1, True),
    ]


def test_quality_report_counts_each_issue_and_includes_zero_counts(spark):
    rows = make_loans(
        {"latitud": "14,5", "longitud": "-90", "kpi": " sana ", "sexo": ""},
        {
            "fecha": "2026-01-31",
            "latitud": "",
            "longitud": "8",
            "mora": "-1",
            "kpi": "other",
        },
        {"dpi": None, "fecha": "soon", "mora": "1,5", "capital_concedido": None},
        {"dpi": None, "fecha": None},
    )
    report = collect_sorted(
        quality.profile_credits(make_df(spark, schemas.CREDIT_SNAPSHOTS, rows))
    )
    null_counts = {
        column: value for metric, column, value in report if metric == "null_count"
    }
    assert (
        len(null_counts),
        null_counts["dpi"],
        null_counts["sexo"],
        null_counts["mora"],
    ) == (35, 2, 3, 0)
    assert [row for row in report if row[0] != "null_count"] == [
        *[("coordinate_outliers", "all", 1), ("duplicate_dpis", "dpi", 2)],
        *[("negative_values", "capital_concedido", 0), ("negative_values", "mora", 1)],
        *[("total_records", "all", 4), ("unknown_status", "kpi", 1)],
        *[("unreadable", "capital_concedido", 0), ("unreadable", "fecha", 1)],
        *[
            ("unreadable", "latitud", 1),
            ("unreadable", "longitud", 0),
            ("unreadable", "mora", 1),
        ],
    ]


def test_source_drift_ignores_case_but_detects_whitespace_and_null_differences(spark):
    schema = "gforms BIGINT, corners BIGINT, area DOUBLE, promotor STRING"
    primary_rows = [
        (0, 4, 1.0, "Muñoz"),
        (1, 4, 1.0, "A"),
        (2, 3, 0.5, None),
        (3, 3, 0.5, None),
        (4, 3, 2.0, "B"),
    ]
    export_rows = [
        (0, 5, 2.0, "MUÑOZ"),
        (1, 4, 1.0, "A "),
        (2, 3, 0.5, None),
        (3, 3, 0.5, "C"),
        (5, 6, 3.0, "B"),
    ]
    drift_df = polygons.compare_sources(
        make_df(spark, schema, primary_rows), make_df(spark, schema, export_rows)
    )
    assert collect_sorted(drift_df) == [
        (0, "both", 4, 5, 1, 2, False),
        (1, "both", 4, 4, 1, 1, True),
        (2, "both", 3, 3, 0.5, 0.5, False),
        (3, "both", 3, 3, 0.5, 0.5, True),
        (4, "only_primary", 3, None, 2, None, None),
        (5, "only_csv", None, 6, None, 3, None),
    ]


def test_transitions_include_entries_and_exits_and_skip_missing_months(clients):
    rows = [
        make_client("stays", fecha=closing_date)
        for closing_date in (SEPTEMBER, DECEMBER)
    ]
    rows += [
        make_client("stays", kpi=None),
        make_client("leaves", fecha=DECEMBER, capital_concedido=5),
    ]
    assert collect_sorted(
        history.compute_status_transitions(clients(*rows, make_client("enters")))
    ) == [
        (DECEMBER, "Sana", "absent", 1, 5, 0.5),
        (DECEMBER, "Sana", "unknown", 1, 100, 0.5),
        (DECEMBER, "absent", "Sana", 1, 0, 1),
    ]


def test_arrears_trend_spans_missing_months_and_volatility_threshold_is_exclusive(
    clients,
):
    arrears_by_date = {SEPTEMBER: 50, NOVEMBER: 30, DECEMBER: 40, JANUARY: 20}
    rows = [
        make_client("1", fecha=closing_date, mora=arrears, cod_sucursal="S")
        for closing_date, arrears in arrears_by_date.items()
    ]
    trends = collect_sorted(
        history.compute_arrears_trends(clients(*rows, make_client("no branch", mora=9)))
    )
    assert [row[:3] for row in trends] == [
        ("S", closing_date, 1) for closing_date in arrears_by_date
    ]
    assert [row[3:] for row in trends] == [
        pytest.approx(metrics)
        for metrics in [(0.5, None, 0, False), (0.3, None, -0.1, False)]
        + [(0.4, 0.1, 0.1, False), (0.2, -0.2, -0.05, True)]
    ]


def test_cohorts_count_returning_clients_and_include_zero_retention_months(clients):
    rows = [
        make_client("returns", fecha=NOVEMBER, kpi=None),
        make_client("returns", kpi="Mora61_90D"),
    ]
    rows += [make_client("former", fecha=NOVEMBER, kpi="EXCLIENTE")]
    rows += [make_client("lost", fecha=DECEMBER, kpi="Castigado")]
    assert collect_sorted(history.compute_cohorts(clients(*rows))) == [
        (NOVEMBER, NOVEMBER, 2, 1, 0, 0, 0.5),
        (NOVEMBER, DECEMBER, 2, 0, 0, 0, 0),
        (NOVEMBER, JANUARY, 2, 1, 1, 0, 0.5),
        (DECEMBER, DECEMBER, 1, 1, 0, 1, 1),
        (DECEMBER, JANUARY, 1, 0, 0, 0, 0),
    ]


def test_detect_moves_counts_round_trip_twice_and_skips_null_positions(clients):
    origin = (15.0, -90.0)
    destination = (15.0009, -90.0)
    rows = [make_client("1", origin, fecha=SEPTEMBER), make_client("1", fecha=NOVEMBER)]
    rows += [
        make_client("1", destination, fecha=DECEMBER),
        make_client("1", origin, cod_promotor=4),
    ]
    rows += [
        make_client("2", origin, fecha=DECEMBER),
        make_client("2", (15.00089, -90.0)),
    ]
    distance = pytest.approx(0.0009 * METRES_PER_DEGREE)
    assert collect_sorted(history.detect_moves(clients(*rows))) == [
        ("1", DECEMBER, SEPTEMBER, distance, False),
        ("1", JANUARY, DECEMBER, distance, True),
    ]


def test_link_by_phone_is_transitive_and_ignores_placeholders_and_short_numbers(
    clients,
):
    phones = {
        "b": ("5550-0001", None),
        "c": ("(5550) 0002", "55500001"),
        "Z": ("00000000", "5550 0002"),
        "d": ("0000-0000", "5550001"),
        "e": ("5550001", None),
    }
    rows = (
        make_client(dpi, mora=1, **dict(zip(households.PHONE_COLUMNS, numbers)))
        for dpi, numbers in phones.items()
    )
    assert collect_sorted(households.link_by_phone(clients(*rows))) == [
        *((dpi, "Z", 3, 300, 3) for dpi in "Zbc"),
        ("d", "d", 1, 100, 1),
        ("e", "e", 1, 100, 1),
    ]


def test_layer_summary_includes_empty_layers_and_skips_zero_coordinates(clients):
    statuses = ["Sana", "Sana", "mora x", "EXCLIENTE", "Colocación", None]
    rows = [make_client(str(i), (50.0, 8.0), kpi=kpi) for i, kpi in enumerate(statuses)]
    summary_df = features.count_client_layers(
        clients(*rows, make_client("a", (0.0, 8.0)), make_client("b"))
    )
    assert dict(collect_sorted(summary_df)) == dict(
        zip(features.CLIENT_LAYERS, [2, 0, 1, 1, 0])
    )


def test_pending_advice_and_error_rate_use_latest_reply(spark, tmp_path):
    cluster_rows = [
        ("a", "MORA", None),
        ("b", "MORA", ""),
        ("c", None, ""),
        ("d", "SANO", ""),
        ("e", "X", " "),
    ]
    # Synthetic replies for this test.
    replies = [
        (1, "a", 5, None),
        (2, "a", 5, "fine"),
        (3, "b", 9, "[]"),
        (4, "b", 1, "old"),
        (5, "d", 0, "ok"),
    ]
    source_dir = make_parquet_source(
        spark,
        tmp_path,
        stored_clusters=[
            dict(zip(("cluster_key", "categoria", "insights"), row))
            for row in cluster_rows
        ],
        advice_replies=[
            {
                "reply_id": reply_id,
                "cluster_key": key,
                "received_at": timestamp_at(seconds),
                "reply": text,
            }
            for reply_id, key, seconds, text in replies
        ],
    ).folder
    pending_df = advice.advice_pending(spark, source_dir)
    assert collect_sorted(pending_df, "cluster_key") == [(key,) for key in "abcd"]
    assert collect_sorted(advice.advice_error_rate(spark, source_dir)) == [
        (False, None, 1, 1, 1, "error"),
        (False, "MORA", 2, 1, 0.5, "warning"),
        (False, "SANO", 1, 0, 0, "ok"),
        (True, None, 4, 2, 0.5, "warning"),
    ]
