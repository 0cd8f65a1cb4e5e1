"""Queries that publish map layers and refresh the promoter catalogue they depend on."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanatlas import schemas
from loanatlas.errors import MissingLayerError
from loanatlas.functions.dates import get_due_month_ends
from loanatlas.functions.sql import to_select_exprs, case_when
from loanatlas.operators import features
from loanatlas.operators.cleaning import (
    CLIENT_KEY,
    COORDINATE_COLUMNS,
    CREDIT_STATE_COLUMNS,
)
from loanatlas.operators.skew import equi_join
from loanatlas.plans import layers
from loanatlas.plans.catalogues import refresh_branches, refresh_promoters
from loanatlas.plans.map_rebuild import rebuild_map
from loanatlas.plans.sectors import refresh_sectors
from loanatlas.plans.warehouse import Warehouse
from loanatlas.queries.inputs import (
    MAP_TABLES,
    DEFAULT_RUN_DAY,
    Origin,
    load_clients,
    restore_fallback_export,
    create_temp_warehouse,
)
from loanatlas.scratch import run_concurrently, materialize, new_scratch_path
from loanatlas.sources.extracts import ParquetSource, Source


def _read_published_features(
    warehouse: Warehouse, layer_ids: list[int], properties: StructType | str
) -> DataFrame:
    """Read the given layers' features, parsing their JSON properties into the ``shown`` struct."""
    published_features = warehouse.features.read(layer_ids)
    return published_features.withColumn("shown", F.from_json("properties", properties))


def promoter_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reload and return the promoter catalogue, unpivoting the wide source to one row per slot."""
    warehouse = Warehouse.temporary(spark)
    refresh_promoters(ParquetSource(spark, folder), warehouse)
    return warehouse.promoters.read()


def _build_sector_layer(
    spark: SparkSession, folder: str, primary: Source, export_path: str | None = None
) -> DataFrame:
    source = ParquetSource(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: warehouse.inherit(source, *MAP_TABLES),
        lambda: refresh_promoters(source, warehouse),
    )
    with suppress(MissingLayerError):
        refresh_sectors(primary, warehouse, export_path)

    layer_ids = list(layers.find_layers(warehouse, [features.SECTOR_LAYER]).values())
    string_fields = ("promotor", "nom_sector", "tipo_promotor", "estado")
    properties_schema = ", ".join(
        ["GFORMS BIGINT", *(f"{name.upper()} STRING" for name in string_fields)]
    )
    sector_features = _read_published_features(
        warehouse, layer_ids, properties_schema
    ).selectExpr(
        "*",
        *to_select_exprs(
            **{name: f"shown.{name.upper()}" for name in ("gforms", *string_fields)}
        ),
    )
    polygon_stats = warehouse.sectors.read().select(
        "gforms", "method", "corners", "area"
    )
    return equi_join(sector_features, polygon_stats, ["gforms"]).selectExpr(
        *("layer_id", "feature_index", "gforms", "promotor", "nom_sector"),
        *(
            "method",
            "corners",
            "area",
            "tipo_promotor",
            "estado",
            "geometry",
            "properties",
        ),
        f"'{warehouse.sectors.notes()['data_source']}' AS data_source",
    )


def sector_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the sector layer; the result is empty if the layer does not exist."""
    return _build_sector_layer(spark, folder, ParquetSource(spark, folder)).drop(
        "data_source"
    )


def sector_refresh_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a primary source outage and return the sector layer built from the fallback."""
    unavailable_source = ParquetSource(spark, new_scratch_path(spark, "unreachable"))
    return _build_sector_layer(
        spark, folder, unavailable_source, restore_fallback_export(spark, folder)
    )


def branch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reload and return the branches, each with its map feature if it has coordinates."""
    warehouse = create_temp_warehouse(spark, folder, *MAP_TABLES)
    refresh_branches(ParquetSource(spark, folder), warehouse)
    branches = warehouse.branches.read()
    layer_id = layers.require_layer(warehouse, features.BRANCH_LAYER)
    mapped_branches = _read_published_features(
        warehouse, [layer_id], branches.schema
    ).selectExpr(
        "shown.*",
        "true AS on_map",
        "layer_id",
        "feature_index",
        "geometry",
        "properties",
    )
    unmapped_branches = branches.filter(f"NOT {features.IS_MAPPABLE}").selectExpr(
        "*", "false AS on_map"
    )
    return mapped_branches.unionByName(unmapped_branches, allowMissingColumns=True)


def client_layers_refresh(
    spark: SparkSession, folder: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Refresh the five client layers and return their point features."""
    columns = (*COORDINATE_COLUMNS, *CREDIT_STATE_COLUMNS)
    warehouse, clients = run_concurrently(
        spark,
        lambda: create_temp_warehouse(spark, folder, *MAP_TABLES),
        lambda: materialize(
            load_clients(spark, folder, get_due_month_ends(run_day), columns)
        ),
    )
    layers.refresh_client_layers(warehouse, clients)
    layer_ids = layers.find_layers(warehouse, features.CLIENT_LAYERS)
    properties_schema = StructType(
        [schemas.CLIENTS[name] for name in (*CLIENT_KEY, "kpi", *COORDINATE_COLUMNS)]
    )
    layer_conditions = {
        name: f"layer_id = {layer_ids.get(name, 'NULL')}"
        for name in features.CLIENT_LAYERS
    }
    return _read_published_features(
        warehouse, list(layer_ids.values()), properties_schema
    ).selectExpr(
        f"{case_when(layer_conditions)} AS layer_name",
        *("layer_id", "feature_index", "shown.*", "geometry", "properties"),
    )


def client_layer_summary(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Count the points each client layer would contain, without publishing anything."""
    return features.count_client_layers(
        load_clients(
            spark, origin, get_due_month_ends(run_day), (*COORDINATE_COLUMNS, "kpi")
        )
    )


def cluster_layer_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the stored clusters to their layer and return the features of all layers."""
    warehouse = create_temp_warehouse(spark, folder, *MAP_TABLES, "stored_clusters")
    is_new = "false"
    with suppress(MissingLayerError):
        layers.sync_cluster_layer(warehouse)
        is_new = f"layer_id = {layers.require_layer(warehouse, features.CLUSTER_LAYER, True)}"
    provenance_exprs = to_select_exprs(
        old_feature_id=f"IF({is_new}, NULL, feature_id)",
        cluster_key=f"IF({is_new}, from_json(properties, 'cluster_key STRING').cluster_key, NULL)",
    )
    return warehouse.features.read().selectExpr(
        "layer_id", *provenance_exprs, "feature_index", "geometry", "properties"
    )


def layer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each layer's actual and recorded feature counts, and correct the recorded count."""
    return layers.recount_layers(create_temp_warehouse(spark, folder, *MAP_TABLES))


def map_rebuild(
    spark: SparkSession, folder: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Rebuild the whole map and return each layer's actual and recorded feature counts."""
    warehouse = create_temp_warehouse(spark, folder, *MAP_TABLES)
    rebuilt_layers = rebuild_map(
        ParquetSource(spark, folder), warehouse, run_day
    ).figures
    return features.count_features(
        warehouse.layers.read(), warehouse.features.read()
    ).select(
        "layer_id",
        "layer_name",
        F.col("layer_id").isin(list(map(int, rebuilt_layers))).alias("rebuilt"),
        F.col("total_features").alias("features"),
        F.col("recorded_total").alias("total_features"),
    )
