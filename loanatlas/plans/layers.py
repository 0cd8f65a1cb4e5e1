"""Publish map layers by overwriting their features and updating their feature counts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas import schemas
from loanatlas.errors import JobError, MissingLayerError
from loanatlas.functions.sql import to_column_map, to_aliased_columns
from loanatlas.operators import features
from loanatlas.operators.columns import conform_to_schema
from loanatlas.plans.tracker import Job, JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import materialize, observe_metrics

# Feature ids are allocated in ranges of this size, skipping the first range.
IDS_PER_RANGE = 2**42
_ID_RANGES = 2**63 // IDS_PER_RANGE - 1
_NOW = "convert_timezone('UTC', localtimestamp())"


def find_layers(
    warehouse: Warehouse, names: Iterable[str], active_only: bool = False
) -> dict[str, int]:
    """Return the lowest ``layer_id`` for each layer name, omitting names that are not found."""
    layers = warehouse.layers.read().filter(F.col("layer_name").isin(*names))
    if active_only:
        layers = layers.filter("is_active")
    # The layer table is maintained manually, so it is small enough to collect.
    return dict(sorted(layers.select("layer_name", "layer_id").collect(), reverse=True))


def require_layer(warehouse: Warehouse, name: str, active_only: bool = False) -> int:
    """Return a layer's id, raising :class:`MissingLayerError` if it is not found."""
    layer_ids = find_layers(warehouse, [name], active_only)
    if not layer_ids:
        raise MissingLayerError(
            f"the map has no {'active ' * active_only}layer named {name}"
        )
    return layer_ids[name]


def ensure_layer(warehouse: Warehouse, name: str) -> int:
    """Return a layer's id, creating the layer with the next id if it does not exist."""
    if layer_ids := find_layers(warehouse, [name]):
        return layer_ids[name]
    new_layer = warehouse.layers.read().select(
        *to_aliased_columns(
            layer_id="coalesce(max(layer_id), 0) + 1",
            is_active="true",
            total_features="0",
        ),
        F.lit(name).alias("layer_name"),
    )
    warehouse.layers.append(new_layer)
    return require_layer(warehouse, name)


def replace_features(
    warehouse: Warehouse, df: DataFrame, layer_ids: Sequence[int]
) -> dict[int, int]:
    """Overwrite the given layers' features with ``df`` and return the count per layer.

    Features and counts are committed atomically.
    """
    layer_offset = (
        f"array_position(array({', '.join(map(str, layer_ids))}), layer_id) - 1"
    )
    first_id = _find_free_id_range(warehouse, layer_ids)
    feature_id = f"{first_id} + feature_index * {len(layer_ids)} + {layer_offset}"
    features_df, observation = observe_metrics(
        conform_to_schema(
            df.withColumns(to_column_map(feature_id=feature_id)), schemas.MAP_FEATURES
        ),
        **{str(layer_id): f"count_if(layer_id = {layer_id})" for layer_id in layer_ids},
    )

    def get_feature_counts() -> dict[int, int]:
        return {int(layer_id): count for layer_id, count in observation.get.items()}

    warehouse.features.replace_partitions(
        features_df, layer_ids, lambda: warehouse.layers.note(get_feature_counts())
    )
    return get_feature_counts()


def _find_free_id_range(warehouse: Warehouse, layer_ids: Sequence[int]) -> int:
    """Return the start of a feature id range that no other layer uses.

    The search starts at a range derived from the lowest of ``layer_ids``. Parquet statistics
    answer each check without scanning feature rows.
    """
    other_features = warehouse.features.read(
        set(warehouse.features.partitions()) - set(map(str, layer_ids))
    )
    for offset in range(_ID_RANGES):
        first_id = (1 + (min(layer_ids) + offset) % _ID_RANGES) * IDS_PER_RANGE
        if other_features.filter(
            f"feature_id BETWEEN {first_id} AND {first_id + IDS_PER_RANGE - 1}"
        ).isEmpty():
            return first_id
    raise JobError("the map has no free range of feature ids")


def replace_layer(warehouse: Warehouse, df: DataFrame, layer_id: int) -> int:
    """Overwrite a single layer with :func:`replace_features` and return its feature count."""
    with_layer_id = df.withColumns(to_column_map(layer_id=f"{layer_id}L"))
    return replace_features(warehouse, with_layer_id, [layer_id])[layer_id]


def publish_clusters(
    warehouse: Warehouse, layer_name: str = features.CLUSTER_LAYER
) -> int:
    """Publish the cluster table to an active layer and return the feature count."""
    layer_id = require_layer(warehouse, layer_name, active_only=True)
    return replace_layer(
        warehouse, features.build_cluster_features(warehouse.clusters.read()), layer_id
    )


def sync_cluster_layer(
    warehouse: Warehouse, layer_name: str = features.CLUSTER_LAYER
) -> JobReport:
    """Republish the stored clusters to the map without reclustering."""

    def run_attempt(job: Job) -> JobReport:
        job.status("loading", f"publishing the clusters in {layer_name}")
        total = publish_clusters(warehouse, layer_name)
        return JobReport(
            f"{total:,} features in {layer_name}", {"features": total}, total, total
        )

    return warehouse.tracker.run("cluster_layer_sync", run_attempt)


def refresh_client_layers(
    warehouse: Warehouse, clients: DataFrame | None = None
) -> JobReport:
    """Publish ``clients`` (by default the client table) to the five status layers."""

    def run_attempt(job: Job) -> JobReport:
        job.status("loading", "publishing the client layers")
        layer_ids = find_layers(warehouse, features.CLIENT_LAYERS)
        counts_by_id = {}
        if layer_ids:
            clients_df = warehouse.clients.read() if clients is None else clients
            points = features.build_client_features(clients_df)
            cases = " ".join(
                f"WHEN '{name}' THEN {layer_id}L"
                for name, layer_id in layer_ids.items()
            )
            with_layer_id = points.withColumns(
                to_column_map(layer_id=f"CASE layer_name {cases} END")
            )
            counts_by_id = replace_features(
                warehouse,
                with_layer_id.filter("layer_id IS NOT NULL"),
                sorted(layer_ids.values()),
            )
        counts = {
            name: counts_by_id.get(layer_ids.get(name), 0)
            for name in features.CLIENT_LAYERS
        }
        total = sum(counts.values())
        detail = ", ".join(f"{count:,} in {name}" for name, count in counts.items())
        warnings = [
            f"the map has no layer {name}" for name in counts if name not in layer_ids
        ]
        metrics = counts | {"features": total}
        return JobReport(
            f"{total:,} features: {detail}", metrics, total, total, warnings
        )

    return warehouse.tracker.run("client_layers_refresh", run_attempt, retries=2)


def recount_layers(warehouse: Warehouse) -> DataFrame:
    """Recompute and store the feature count of every registered layer, and return the counts."""
    layers = warehouse.layers.read()
    counts = materialize(features.count_features(layers, warehouse.features.read()))
    updates = counts.selectExpr("layer_id", "total_features", f"{_NOW} AS updated_at")
    warehouse.layers.correct(
        layers.drop("total_features", "updated_at").join(updates, "layer_id")
    )
    return counts
