"""Tests for query plan properties that only matter at scale and are not visible in query results."""

import re

import pytest

from loanatlas.operators.assignment import ASSIGNMENT_COLUMNS
from loanatlas.operators.cleaning import POSITION_COLUMNS
from loanatlas.operators.clusters import anchor_clients
from loanatlas.operators.skew import equi_join, skew_join
from loanatlas.queries import credits, portfolio
from loanatlas.queries.inputs import (
    load_clients_and_sectors,
    load_clients,
    load_polygons,
)
from tests.tables import CLOSINGS, explain_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_load_clients_pushes_down_date_filter_and_shuffles_once(spark, data_dir):
    plan = explain_plan(load_clients(spark, str(data_dir / "sf0.001"), CLOSINGS, None))
    assert re.search(r"PushedFilters: .*In\(fecha", plan)
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "Python" not in plan


def test_loading_positions_prunes_scan_to_five_columns(spark, data_dir):
    plan = explain_plan(
        load_clients(spark, str(data_dir / "sf0.001"), CLOSINGS, POSITION_COLUMNS)
    )
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "extract_row",
        "dpi",
        "latitud",
        "longitud",
        "fecha",
    ]


def test_client_window_reuses_merge_shuffle(spark, data_dir):
    assert (
        count_plan_nodes(
            explain_plan(portfolio.client_moves(spark, str(data_dir / "sf0.001"))),
            "Exchange",
        )
        == 1
    )


@pytest.mark.usefixtures("either_size")
def test_sector_assignment_uses_equi_joins_without_rematerializing_clients(
    spark, data_dir
):
    clients_df, sectors = load_clients_and_sectors(
        spark, str(data_dir / "sf0.001"), CLOSINGS, ASSIGNMENT_COLUMNS
    )
    assigned_df = sectors.assign(clients_df)
    assert set(clients_df.inputFiles()) < set(assigned_df.inputFiles())
    assert not re.search(
        "NestedLoop|Cartesian", explain_plan(anchor_clients(assigned_df))
    )


@pytest.mark.usefixtures("as_if_large")
def test_equi_join_triggers_no_jobs_and_skips_salting(spark):
    df = spark.range(1_000).selectExpr("id % 100 AS key").distinct()
    spark.sparkContext.setJobGroup("plain join", "")
    plan = explain_plan(equi_join(df, df.selectExpr("key", "1 AS value"), ["key"]))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("plain join") == []
    assert "_salt" not in plan


def test_skew_join_adds_no_broadcast_hint(spark):
    joined_df = skew_join(spark.range(100), spark.range(3), ["id"])
    assert "Hint" not in joined_df._jdf.queryExecution().analyzed().toString()


def test_monthly_rejects_pushes_down_latest_month_filter(spark, data_dir):
    plan = explain_plan(credits.monthly_rejects(spark, str(data_dir / "sf0.001")))
    assert "EqualTo(fecha_proceso,2026-01-31)" in plan
    assert count_plan_nodes(plan, "Exchange") == 0


def test_load_polygons_shuffles_once_and_evaluates_udf_once(spark, data_dir):
    plan = explain_plan(load_polygons(spark, str(data_dir / "sf0.001")))
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "ArrowEvalPython"),
    ) == (1, 1)
