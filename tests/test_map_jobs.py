"""Test layer publishing jobs and the CSV fallback for the sector source."""

import json
import threading

import pytest

from loanatlas import schemas
from loanatlas.errors import MissingLayerError
from loanatlas.plans import layers
from loanatlas.plans.catalogues import refresh_branches
from loanatlas.plans.sectors import open_export, refresh_sectors
from loanatlas.queries.sectors import sector_source_probe
from loanatlas.sources.extracts import ParquetSource
from loanatlas.sources.sector_export import read_export
from loanatlas.sources.tables import Table
from tests.tables import (
    JANUARY,
    box,
    make_feature,
    make_df,
    layer,
    collect_sorted,
    make_parquet_source,
    get_job_statuses,
    make_vertices,
)

MANUAL_LAYER_ID = 11
EXPORT = (
    "GForms;Id_Sector;LON;lat;promotor;nomina;sucursal;cod_sucursal;region;cod_region;"
    "distrito;cod_distrito;nom_sector;id_tiposec;Sector\r\n"
    "7;1;0;0;Muñoz\r\n7;2;1;0\r\n7;3;0;1\r\n"
)


@pytest.fixture
def map_with(spark, warehouse, tmp_path):
    """Return a helper that seeds the given layers and a manual layer with one feature each."""

    def seed_layers(*layer_rows):
        layer_rows = [*layer_rows, layer(MANUAL_LAYER_ID, "Rutas")]
        feature_rows = [
            make_feature(100 + row["layer_id"], row["layer_id"]) for row in layer_rows
        ]
        source = make_parquet_source(
            spark, tmp_path / "map", map_layers=layer_rows, map_features=feature_rows
        )
        warehouse.inherit(source, "map_layers", "map_features")

    return seed_layers


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export.csv").write_bytes(EXPORT.encode("latin-1"))
    return str(tmp_path / "export.csv")


def get_layer_totals(warehouse):
    return dict(collect_sorted(warehouse.layers.read(), "layer_id", "total_features"))


def test_sector_refresh_replaces_only_its_layer_and_is_idempotent(
    spark, warehouse, tmp_path, map_with
):
    map_with(
        layer(1, "Sectores-Promotor", is_active=False), layer(2, "Sectores-Promotor")
    )
    promoters = [
        {"cod_promotor": 5, "page_no": page, "estado": f"E{page}"} for page in (2, 1)
    ]
    warehouse.promoters.replace(
        make_df(spark, schemas.PROMOTERS, [*promoters, {"cod_promotor": 8}])
    )
    vertices = make_vertices({5: box(0, 0, 1, 1), 0: box(0, 0, 9, 9), 6: [(0, 0)]})
    source = make_parquet_source(spark, tmp_path, sector_vertices=vertices)

    report = refresh_sectors(source, warehouse)
    published_rows = collect_sorted(warehouse.features.read())
    refresh_sectors(source, warehouse)

    assert collect_sorted(warehouse.features.read()) == published_rows
    first_id = 2 * layers.IDS_PER_RANGE
    assert [row[:3] for row in published_rows] == [
        *[(102, 2, 0), (111, MANUAL_LAYER_ID, 0)],
        *[(first_id, 1, 0), (first_id + 1, 1, 1), (first_id + 2, 1, 2)],
    ]
    properties = [json.loads(row[-1]) for row in published_rows[2:]]
    assert [(props["GFORMS"], props["ESTADO"]) for props in properties] == [
        (0, None),
        (5, "E1"),
        (5, "E2"),
    ]
    assert get_layer_totals(warehouse) == {1: 3, 2: 99, MANUAL_LAYER_ID: 99}
    assert report.warnings == ["sector_vertices: ignored columns sector"]


class PartiallyFailingSource(ParquetSource):
    def read(self, name):
        return (
            super()
            .read(name)
            .filter("IF(id_sector < 3, true, raise_error('connection lost'))")
        )


class HangingSource(ParquetSource):
    def columns(self, name):
        threading.Event().wait(20)
        raise ConnectionError("no answer")


@pytest.mark.parametrize(
    ("kind", "timeout", "used", "gforms"),
    [
        (ParquetSource, 60, "primary", 5),
        (PartiallyFailingSource, 60, "csv", 7),
        (HangingSource, 0.2, "csv", 7),
    ],
)
def test_sector_refresh_falls_back_to_csv_when_primary_source_fails(
    spark, warehouse, tmp_path, map_with, export, kind, timeout, used, gforms
):
    map_with(layer(1, "Sectores-Promotor"))
    make_parquet_source(
        spark, tmp_path, sector_vertices=make_vertices({5: box(0, 0, 1, 1)})
    )
    refresh_sectors(kind(spark, str(tmp_path)), warehouse, export, timeout)
    assert collect_sorted(
        warehouse.sector_vertices.read().select("gforms").distinct()
    ) == [(gforms,)]
    [(status, message)] = collect_sorted(warehouse.jobs(), "status", "message")
    assert status == "completed"
    assert f"from the {used} source" in message
    assert ("failed with" in message, "TimeoutError" in message) == (
        used == "csv",
        kind is HangingSource,
    )


def test_sector_refresh_fails_without_writing_when_both_sources_are_missing(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        refresh_sectors(
            make_parquet_source(spark, tmp_path),
            warehouse,
            str(tmp_path / "nowhere.csv"),
        )
    assert not warehouse.sector_vertices.exists()
    assert get_job_statuses(warehouse.tracker)[-1] == "failed"


def test_export_reader_preserves_malformed_rows(spark, tmp_path):
    # These lines are intentionally malformed.
    lines = [
        '1;2;-90,5;1e1;"a;""b""";\\ ñ ',
        "",
        "  ",
        '"GFORMS";x',
        "#;1.5;NaN;.5;" + ";" * 20,
    ]
    lines += [" \t", " 3\t;4 ; -90.5 ;\xa014"]
    (tmp_path / "odd.csv").write_bytes("\n".join(lines).encode("latin-1"))
    assert [
        row[:6] for row in collect_sorted(read_export(spark, str(tmp_path / "odd.csv")))
    ] == [
        (None, None, None, 0.5, None, None),
        (1, 2, None, 10.0, 'a;"b"', "\\ ñ "),
        (3, 4, -90.5, None, None, None),
    ]


def test_export_fields_are_positional_and_headers_must_start_with_gforms(
    spark, tmp_path
):
    columns = schemas.RAW_VERTICES.names
    swapped_header = ";".join([*columns[:2], "lat", "lon", *columns[4:]]).upper()
    path = tmp_path / "other.csv"
    path.write_text(
        "\n".join(["7;1;-90.5;14.5", swapped_header, ";".join(reversed(columns))])
    )
    vertices_df, warnings = open_export(spark, str(path))
    assert collect_sorted(vertices_df, *columns[:4]) == [
        (None,) * 4,
        (7, 1, -90.5, 14.5),
    ]
    assert warnings == [
        f"{path}: read in the usual order, though the header moves lat, lon"
    ]


def test_new_feature_ids_avoid_collisions_even_with_max_existing_id(
    spark, warehouse, map_with
):
    map_with(layer(2, "Grupos"))
    existing_features = [
        make_feature(feature_id, MANUAL_LAYER_ID)
        for feature_id in (2**63 - 1, 3 * layers.IDS_PER_RANGE + 1)
    ]
    warehouse.features.append(make_df(spark, schemas.MAP_FEATURES, existing_features))
    cluster_rows = [{"cluster_key": key, "geometria": "new"} for key in "ab"]
    warehouse.clusters.replace(make_df(spark, schemas.CLUSTERS, cluster_rows))
    layers.sync_cluster_layer(warehouse, "Grupos")
    assert len(set(collect_sorted(warehouse.features.read(), "feature_id"))) == 5


@pytest.mark.parametrize(
    ("published", "total", "features"), [(False, 99, 1), (True, 0, 0)]
)
def test_features_and_total_update_atomically_when_interrupted(
    warehouse, map_with, monkeypatch, published, total, features
):
    def interrupt_publish(table, version):
        if published:
            original_publish(table, version)
        raise KeyboardInterrupt

    map_with(layer(2, "Grupos"))
    original_publish = Table._publish
    monkeypatch.setattr(Table, "_publish", interrupt_publish)
    with pytest.raises(KeyboardInterrupt):
        layers.sync_cluster_layer(warehouse, "Grupos")
    assert (get_layer_totals(warehouse)[2], warehouse.features.read([2]).count()) == (
        total,
        features,
    )


def test_corrupt_sector_source_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "sector_vertices.parquet").write_text(
        "corrupted on purpose for the test"
    )
    with pytest.raises(Exception, match="(?i)parquet"):
        sector_source_probe(spark, str(tmp_path))


def test_branch_layer_is_created_once(spark, warehouse, tmp_path, map_with):
    map_with()
    branch = {"cod_sucursal": "1", "tipo": 1, "latitud": 15.0, "longitud": -90.0}
    overrides = [{}, {}, {"latitud": 0.0}, {"longitud": float("nan")}, {"tipo": 2}]
    source = make_parquet_source(
        spark, tmp_path, agencies=[branch | override for override in overrides]
    )
    refresh_branches(source, warehouse)
    assert refresh_branches(source, warehouse).figures == {
        "records_loaded": 4,
        "features": 2,
    }
    points = collect_sorted(warehouse.features.read([12]), "feature_index", "geometry")
    assert points == [(0, "POINT (-90.0 15.0)"), (1, "POINT (-90.0 15.0)")]
    assert get_layer_totals(warehouse) == {MANUAL_LAYER_ID: 99, 12: 2}


def test_client_layers_are_replaced_together_including_empty_results(
    spark, warehouse, map_with
):
    map_with(
        layer(4, "ClientesSanos"),
        layer(6, "ClientesMora"),
        layer(8, "ClientesColocacion"),
    )
    kpis = ["Sana", "Mora31_60D", "MORA91D_MAS", "Colocación", "Castigado", None]
    rows = [
        {"dpi": str(n), "fecha": JANUARY, "kpi": kpi, "latitud": 50.0, "longitud": 8.0}
        for n, kpi in enumerate(kpis)
    ]
    warehouse.clients.replace(make_df(spark, schemas.CLIENTS, rows))
    report = layers.refresh_client_layers(warehouse)

    features_df = warehouse.features.read()
    assert collect_sorted(features_df, "layer_id", "feature_index") == [
        (4, 0),
        (6, 0),
        (6, 1),
        (MANUAL_LAYER_ID, 0),
    ]
    assert features_df.select("feature_id").distinct().count() == 4
    assert get_layer_totals(warehouse) == {4: 1, 6: 2, 8: 0, MANUAL_LAYER_ID: 99}
    assert list(report.figures.values()) == [1, 0, 2, 0, 0, 3]


def test_inactive_cluster_layer_is_rejected_and_unchanged(warehouse, map_with):
    map_with(layer(2, "Grupos", is_active=False))
    with pytest.raises(MissingLayerError, match="Grupos"):
        layers.sync_cluster_layer(warehouse, "Grupos")
    assert collect_sorted(warehouse.features.read(), "geometry") == [("old",)] * 2


def test_recount_updates_known_layers_without_inserting_new_ones(
    spark, warehouse, map_with
):
    map_with()
    warehouse.features.append(
        make_df(spark, schemas.MAP_FEATURES, [make_feature(1, layer_id=77)])
    )
    actual = collect_sorted(
        layers.recount_layers(warehouse), "layer_id", "is_known", "was_stale"
    )
    assert actual == [(MANUAL_LAYER_ID, True, True), (77, False, False)]
    assert get_layer_totals(warehouse) == {MANUAL_LAYER_ID: 1}
