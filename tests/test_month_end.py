"""Test the month-end pipeline and its cluster analysis, including failures and restarts."""

import json

import pytest

from loanatlas import schemas
from loanatlas.cli import main
from loanatlas.errors import NoClustersError
from loanatlas.operators.cleaning import build_clients
from loanatlas.operators.polygons import build_polygons
from loanatlas.plans import clusters
from loanatlas.plans.month_end import run_month_end
from loanatlas.sources.text_service import make_concurrent_service
from tests.tables import (
    CLOSINGS,
    JANUARY,
    RUN_DAY,
    box,
    make_df,
    layer,
    make_loans,
    made_up_reply,
    collect_sorted,
    make_parquet_source,
    get_job_statuses,
    make_vertices,
)


@pytest.fixture
def source(spark, tmp_path):
    """Return a source with one sector, nine clustered clients and one without coordinates."""
    clustered_clients = [
        {"dpi": f"{n}", "latitud": f"15.000{n}", "longitud": "-90.0"} for n in range(9)
    ]
    return make_parquet_source(
        spark,
        tmp_path / "source",
        credit_snapshots=make_loans(
            *clustered_clients, {"dpi": "unlocated", "cod_promotor": 3}
        ),
        sector_vertices=make_vertices({3: box(-91, 14, -89, 16)}),
        map_layers=[layer(2, "Clusters-Creditos")],
        stored_clusters=[{"cluster_key": "old"}],
    )


def test_restart_after_clustering_failure_skips_completed_refresh(
    source, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("executor lost")

    warehouse.inherit(source, "map_layers", "stored_clusters")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(clusters, "anchor_clients", raise_connection_error)
        run_month_end(source, warehouse, RUN_DAY)
    attempt_statuses = [
        "clustering",
        "retrying",
        "clustering",
        "retrying",
        "clustering",
        "failed",
    ]
    assert get_job_statuses(warehouse.tracker, "cluster_analysis") == [
        "queued",
        *attempt_statuses,
    ]
    assert collect_sorted(warehouse.clusters.read(), "cluster_key") == [("old",)]

    def fake_text_service(prompts):
        assert (
            warehouse.features.read().count() == 1
        ), "the map must not wait for the advice"
        return make_concurrent_service(made_up_reply)(prompts)

    report = run_month_end(source, warehouse, RUN_DAY, fake_text_service)
    assert get_job_statuses(warehouse.tracker, "credit_refresh").count("completed") == 1
    assert [
        report.figures[name] for name in ("records_loaded", *clusters.REPORT_METRICS)
    ] == [10, 10, 1, 1, 1]
    [(properties,)] = collect_sorted(warehouse.features.read(), "properties")
    assert json.loads(properties)["cluster_key"] == "3_0"
    assert json.loads(properties)["insights"]


def test_existing_clusters_are_preserved_when_analysis_finds_none(
    spark, source, warehouse
):
    warehouse.inherit(source, "map_layers", "stored_clusters")
    isolated_client = {
        "dpi": "1",
        "fecha": JANUARY,
        "latitud": 15.0,
        "longitud": -90.0,
        "tiene_coordenadas": True,
    }
    warehouse.clients.replace(make_df(spark, schemas.CLIENTS, [isolated_client]))
    assert (
        "nothing was written"
        in clusters.analyse_clusters(warehouse, CLOSINGS, RUN_DAY).message
    )

    warehouse.sectors.replace(build_polygons(source.read("sector_vertices")))
    with pytest.raises(NoClustersError):
        clusters.analyse_clusters(
            warehouse, ["30/11/2025", "2025-12-31", JANUARY], RUN_DAY
        )
    assert get_job_statuses(warehouse.tracker)[-1] == "failed"
    assert collect_sorted(warehouse.clusters.read(), "cluster_key") == [("old",)]


def test_cli_runs_jobs_and_reports_failure(source, warehouse, capsys):
    path_args = ["--source", source.folder, "--warehouse", warehouse.root]
    assert main(["sync-cluster-layer", "--warehouse", warehouse.root]) == 1
    assert main(["inherit", *path_args, "--tables", "map_layers"]) == 0
    assert main(["month-end", *path_args, "--run-day", "10/02/2026"]) == 0
    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["figures"]["features"] == 1
    )

    assert main(["recent-jobs", "--warehouse", warehouse.root, "--limit", "2"]) == 0
    assert capsys.readouterr().out.count("|completed|") == 2
