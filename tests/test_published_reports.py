"""Tests for map rebuilds and for reporting on any month from published data."""

from datetime import date

import pytest
from loanatlas.cli import main
from loanatlas.operators.clusters import label_clients
from loanatlas.operators.polygons import build_polygons
from loanatlas.plans.map_rebuild import rebuild_map
from loanatlas.queries import clusters, layers
from loanatlas.queries.statements import build_statement
from tests.tables import (
    box,
    make_feature,
    layer,
    make_loans,
    collect_sorted,
    make_parquet_source,
    make_vertices,
)

OCTOBER = date(2025, 10, 31)


@pytest.fixture
def source(spark, tmp_path):
    """Build a source with eight co-located clients in October; one remains, in arrears, in December and January."""
    base_fields = {"latitud": "15", "longitud": "-90", "kpi": "Sana"}
    rows = [
        {"dpi": str(client_id), "fecha": "31/10/2025", **base_fields}
        for client_id in range(8)
    ]
    rows += [
        {
            "dpi": "0",
            "fecha": closing_date,
            **base_fields,
            "kpi": "MORA1_30D",
            "mora": arrears,
        }
        for closing_date, arrears in (("31/12/2025", "15"), ("31/01/2026", "40"))
    ]
    source_dir = tmp_path / "source"
    catalogue_df = spark.sql("SELECT 1L AS page_no, 3L AS cod_promotor_m1")
    catalogue_df.write.parquet(f"{source_dir}/promoter_wide.parquet")
    return make_parquet_source(
        spark,
        source_dir,
        credit_snapshots=make_loans(*rows),
        sector_vertices=make_vertices({3: box(-91, 14, -89, 16)}),
        agencies=[{"cod_sucursal": "1", "tipo": 1, "latitud": 15.0, "longitud": -90.0}],
        map_layers=map(
            layer, (1, 2, 3), ("ClientesMora", "Clusters-Creditos", "ExClientes")
        ),
        map_features=[make_feature(layer_id, layer_id) for layer_id in (1, 2, 3, 9)],
    )


def test_rebuild_preserves_layers_without_replacement_data(spark, source):
    assert collect_sorted(layers.map_rebuild(spark, source.folder)) == [
        (1, "ClientesMora", True, 2, 2),
        (2, "Clusters-Creditos", False, 1, 99),
        (3, "ExClientes", True, 0, 0),
        (4, "Sucursales", True, 1, 1),
        (9, None, False, 1, None),
    ]


def test_rebuild_isolates_missing_layer_failure_and_is_idempotent(source, warehouse):
    warehouse.inherit(source, "map_layers", "map_features")
    reports = [rebuild_map(source, warehouse, "2026-01-05") for _ in range(2)]
    assert reports[0] == reports[1]
    assert reports[1].figures == {"1": 1, "2": 1, "3": 0, "4": 1}
    assert "the map has no layer named Sectores-Promotor" in reports[1].warnings
    assert (warehouse.features.read().count(), warehouse.layers.read().count()) == (
        4,
        4,
    )
    assert collect_sorted(warehouse.job_history.read().groupBy("status").count()) == [
        ("completed", 10),
        ("failed", 2),
    ]
