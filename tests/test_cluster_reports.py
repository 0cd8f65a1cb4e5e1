"""Test cluster reports on synthetic data against hand-calculated values."""

import pytest

from loanatlas import schemas
from loanatlas.operators import cluster_metrics, cluster_reports, clusters
from loanatlas.scratch import materialize
from tests.tables import (
    CLOSINGS,
    DECEMBER,
    JANUARY,
    NOVEMBER,
    box,
    make_client,
    make_df,
    collect_sorted,
    make_sector_map,
)

HAMLET = (15.0, -90.5)
FARM = (15.01, -90.5)
MARKET = (15.5, -89.5)
WEST_BANK = (14.5, -90.0001)
BRIDGE = (14.5, -90.0)
EAST_BANK = (14.5, -89.9999)


@pytest.fixture(scope="module")
def sectors(spark):
    return make_sector_map(spark, {1: box(-91, 14, -90, 16), 2: box(-90, 14, -89, 16)})


@pytest.fixture(scope="module")
def placed(spark, sectors):
    """Return sector-assigned clients at HAMLET (sector 1), MARKET (sector 2) and the boundary.

    HAMLET has eight clients in November and December. In January, h0 has churned, h1 has no
    coordinates, h2 has moved to FARM and h8 is new. MARKET has clients only in January.
    """
    rows = [
        make_client(f"h{n}", HAMLET, fecha=day)
        for n in range(8)
        for day in (NOVEMBER, DECEMBER)
    ]
    rows += [
        make_client(
            "h1", kpi="MORA1_30D", mora=500, cod_promotor=1, tel_principal="555"
        ),
        make_client("h2", FARM, kpi="MORA1_30D", mora=30.004),
        make_client("h3", HAMLET, kpi="MORA1_30D", mora=30.001),
        make_client("h4", HAMLET, kpi="MORA1_30D", mora=39.995),
        make_client("h5", HAMLET, kpi="Mora61_90D", mora=5),
        make_client("h6", HAMLET, kpi="Castigado"),
        make_client("h7", HAMLET, kpi=None),
        make_client("h8", HAMLET, kpi="Colocación"),
        make_client("nowhere", kpi="Mora61_90D", mora=9),
    ]
    rows += [make_client(f"m{n}", MARKET, capital_concedido=0) for n in range(8)]
    rows += [
        make_client(f"v{n}", position)
        for n, position in enumerate([*[WEST_BANK] * 4, BRIDGE, *[EAST_BANK] * 3])
    ]
    return materialize(sectors.assign(make_df(spark, schemas.CLIENTS, rows)))


@pytest.fixture(scope="module")
def labelled(placed):
    return materialize(clusters.label_clients(clusters.anchor_clients(placed)))


@pytest.fixture
def by_hand(spark):
    """Return a factory for labelled DataFrames built from (client, sector, cluster) tuples."""
    schema = schemas.CLIENTS[:].add("gforms", "long").add("cluster_id", "long")
    return lambda *rows: make_df(
        spark,
        schema,
        (
            {**row, "gforms": gforms, "cluster_id": cluster_id}
            for row, gforms, cluster_id in rows
        ),
    )


def test_labels_use_latest_position_and_apply_to_all_months(labelled):
    # h2's latest position is FARM, so the HAMLET cluster contains h0, h1 and h3 to h8.
    prior_month_metrics = (7, 0, 700, 0, *HAMLET, 7, 0, 0, 0, 0, 0)
    assert collect_sorted(
        cluster_metrics.compute_monthly_metrics(labelled, CLOSINGS)
    ) == [
        (1, 0, "m1", *prior_month_metrics),
        (1, 0, "m2", *prior_month_metrics),
        pytest.approx(
            (1, 0, "m3", 6, 74.996, 600, 74.996 / 600, *HAMLET, 0, 1, 2, 0, 1, 1)
        ),
        (2, 0, "m3", 8, 0, 0, 0, *MARKET, 8, 0, 0, 0, 0, 0),
    ]


def test_retention_distinguishes_retained_moved_and_lost_clients(labelled):
    assert collect_sorted(
        cluster_reports.compute_exact_retention(labelled, JANUARY)
    ) == [(1, 0, 7, 5, 1, 1, 1, 5 / 7), (2, 0, 0, 0, 0, 0, 8, None)]


def test_circle_fit_includes_boundary_and_counts_non_members_separately(by_hand):
    labelled_df = by_hand(
        (make_client("founder", HAMLET, fecha=NOVEMBER), 1, 0),
        (make_client("on the rim", (15.00054, -90.49928)), 1, 0),
        (make_client("beyond", (15.00091, -90.5)), 1, 0),
        (make_client("noise", HAMLET), 1, -1),
        (make_client("unassigned", HAMLET), None, -1),
        (make_client("neighbour", (14.9995, -90.5)), 2, 0),
        (make_client("gone", MARKET, fecha=DECEMBER), 2, 1),
    )
    assert collect_sorted(
        cluster_reports.compute_circle_fit(labelled_df, CLOSINGS)
    ) == [(1, 0, 1, 1, 3), (2, 0, 1, 0, 2), (2, 1, 0, 0, 0)]


def test_countrywide_clustering_finds_cross_sector_cluster(placed):
    assert collect_sorted(
        clusters.cluster_country(placed.filter("tiene_coordenadas"))
    ) == [
        ("h0", 8, 8, 1, 0, *HAMLET),
        ("m0", 8, 8, 1, 0, *MARKET),
        pytest.approx(("v0", 8, 8, 2, 1, 14.5, -90 - 0.0001 / 8), abs=1e-9),
    ]


def test_lineage_tracks_continuing_dissolved_and_new_clusters(placed):
    assert collect_sorted(
        clusters.trace_lineage(placed.filter("route = 'polygon'"), CLOSINGS)
    ) == [
        (NOVEMBER, 1, 0, 0, 8, 8, 8),
        (DECEMBER, 1, 0, None, 0, 8, None),
        (DECEMBER, 2, None, 0, 0, None, 8),
    ]


def test_top_five_clusters_per_branch_rank_by_impact_rounded_arrears_and_id(
    spark, sectors
):
    schema = (
        "gforms BIGINT, cluster_id BIGINT, categoria STRING, nivel_impacto STRING, "
        "clientes_m3 BIGINT, mora_total_m3 DOUBLE"
    )
    ranked_rows = [
        (2, 5, "CASTIGOS", "CRITICO", 30, 0.0),
        (2, 4, "MORA", "ALTO", 9, 70.0),
        (1, 3, "MORA", "ALTO", 9, 50.001),
        (2, 2, "MORA", "ALTO", 9, 50.004),
        (1, 1, "COLOCACION", "OPORTUNIDAD ALTA", 9, 900.0),
        (1, 0, "COLOCACION", "CRECIMIENTO", 99, 999.0),
    ]
    classified_df = make_df(
        spark, schema, [(1, 9, "SANO", "BAJO", 9, 9_999.0), *reversed(ranked_rows)]
    )
    assert collect_sorted(
        cluster_reports.rank_priority_clusters(classified_df, sectors)
    ) == [
        (None, rank, *row[:5], round(row[5], 2))
        for rank, row in enumerate(ranked_rows[:5], start=1)
    ]


def test_visit_list_sorts_by_urgency_cluster_risk_arrears_and_client_id(labelled):
    classified_df = cluster_reports.classify_clusters(labelled, CLOSINGS)
    assert collect_sorted(
        cluster_reports.build_visit_list(labelled, classified_df, JANUARY)
    ) == [
        (1, 1, "h5", 1, 5, None, 0, "MORA"),
        (1, 2, "h4", 3, 40, None, 0, "MORA"),
        (1, 3, "h3", 3, 30, None, 0, "MORA"),
        (1, 4, "h1", 3, 500, "555", -1, None),
        (1, 5, "h2", 3, 30, None, -1, None),
    ]
