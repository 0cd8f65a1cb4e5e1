"""Exact DBSCAN on the sphere, partitioned by map tile.

1. Aggregate points that share a position into one weighted *location*, so a default position
   shared by a third of the clients is a single row.
2. Partition locations into square tiles with a margin of two radii. As locations lie on the lattice
   of cleaned positions, a tile's area bounds its row count, regardless of sector size.
3. Find the core locations in each tile and connect them into local clusters. The margin makes the
   result exact for the locations that the tile owns.
4. Merge local clusters that share a core location across tiles, using connected components.

A cluster is identified by its ``seed``, the smallest id among its core points. A border point joins
the reachable cluster with the smallest seed. The result does not depend on row order.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanatlas.functions.geo import STEPS_PER_DEGREE, Point, to_lattice_steps
from loanatlas.functions.sql import to_aliased_columns
from loanatlas.kernels.arrays import get_group_ids, align_batches_to_groups
from loanatlas.kernels.lattice import (
    Spots,
    find_connected_components,
    find_labels_within_radius,
    radius_in_steps,
    sum_weights_within_radius,
)
from loanatlas.operators.components import connected_components
from loanatlas.operators.ordering import with_running_columns
from loanatlas.operators.skew import equi_join
from loanatlas.scratch import materialize

log = logging.getLogger(__name__)

# About 1.1 km. With the margin for 100 m a tile cannot hold more than two million locations.
TILE_STEPS = 1024
LOCATION_KEY = ("y", "x")
_TILE_KEY = ("tile_y", "tile_x")


class DensityParams(NamedTuple):
    """A core point has at least ``min_points`` points, itself included, within ``radius_m``."""

    radius_m: int = 100
    min_points: int = 8


def build_location_key(position: Point) -> dict[str, str]:
    """Return SQL expressions for the location key (``y``, ``x``) of a cleaned position."""
    return {"y": to_lattice_steps(position.lat), "x": to_lattice_steps(position.lon)}


def aggregate_locations(
    points: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per group and location, with its point count and minimum point id.

    Ids must be unique within a group. The id, location key and ``group_cols`` must be non-null.
    """
    return points.groupBy(*group_cols, *LOCATION_KEY).agg(
        *to_aliased_columns(weight="count(*)", first_id=f"min({id_col})")
    )


def count_neighbours(
    locations: DataFrame, group_cols: Sequence[str], radius_m: float
) -> DataFrame:
    """Count the points of the same group within ``radius_m`` of each location."""
    partition_cols = [*group_cols, *_TILE_KEY]
    output_cols = [*group_cols, *LOCATION_KEY]

    def count_partition_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, partition_cols):
            counts = sum_weights_within_radius(
                _extract_locations(tiles, partition_cols),
                tiles["weight"].to_numpy(),
                radius_m,
            )
            result = tiles.select(output_cols).append_column(
                "neighbours", pa.array(counts)
            )
            yield from result.filter(tiles["is_own"]).to_batches()

    tiled = _partition_by_tile(
        locations.drop("first_id"), group_cols, margin_m=radius_m
    )
    return tiled.mapInArrow(
        count_partition_neighbours,
        locations.select(*output_cols).schema.add("neighbours", "long"),
    )


def cluster_locations(
    locations: DataFrame, group_cols: Sequence[str], densities: Sequence[DensityParams]
) -> DataFrame:
    """Run DBSCAN per group for each density setting, shuffling the locations only once.

    Returns a row per density setting and non-noise location: the location's columns, ``radius_m``,
    ``min_points``, ``is_core`` and the ``seed`` of its cluster.
    """
    graph_key = [*group_cols, *DensityParams._fields]
    local_clusters = materialize(
        _compute_local_clusters(locations, group_cols, densities)
    )
    # A core location has one seed in each of the few tiles it is replicated to.
    merge_edges = (
        local_clusters.filter("is_core AND is_shared")
        .groupBy(*graph_key, *LOCATION_KEY)
        .agg(*to_aliased_columns(seeds="collect_set(seed)"))
        .selectExpr(*graph_key, "array_min(seeds) AS node", "explode(seeds) AS other")
    )
    roots = connected_components(merge_edges, graph_key).withColumnRenamed(
        "node", "seed"
    )
    return (
        equi_join(local_clusters.filter("is_own"), roots, [*graph_key, "seed"])
        .groupBy(*locations.columns, *DensityParams._fields, "is_core")
        .agg(*to_aliased_columns(seed="min(coalesce(root, seed))"))
    )


def label_locations(
    locations: DataFrame, group_cols: Sequence[str], density: DensityParams
) -> DataFrame:
    """Return ``cluster_id`` and ``is_core`` for each non-noise location.

    Within each group, clusters are numbered from 0 in the order of their seeds.
    """
    # With each cluster's seed sorted first, a running count of the seeds numbers the clusters.
    numbered = with_running_columns(
        cluster_locations(locations, group_cols, [density]).selectExpr(
            "*", "first_id = seed AS is_seed"
        ),
        keys=group_cols,
        order=["seed", "NOT is_seed", *LOCATION_KEY],
        number="place",
        totals={"seeds": "int(is_seed)"},
    )
    log.info("%d clusters found", numbered.filter("is_seed").count())
    return numbered.selectExpr(
        *group_cols, *LOCATION_KEY, "seeds - 1 AS cluster_id", "is_core"
    )


def _partition_by_tile(
    locations: DataFrame, group_cols: Sequence[str], margin_m: float
) -> DataFrame:
    """Replicate each location to every tile within the margin, then partition and sort by tile."""
    margin_y = radius_in_steps(margin_m) + 1
    margin_x = (
        f"ceil({margin_y} / cos(radians((abs(y) + {margin_y}) / {STEPS_PER_DEGREE})))"
    )

    def to_tile_index(steps: str) -> str:
        return f"floor(({steps}) / {TILE_STEPS})"

    tiles_y = f"sequence({to_tile_index(f'y - {margin_y}')}, {to_tile_index(f'y + {margin_y}')})"
    tiles_x = f"sequence({to_tile_index(f'x - {margin_x}')}, {to_tile_index(f'x + {margin_x}')})"
    return (
        locations.selectExpr("*", f"{tiles_y} AS tiles_y", f"{tiles_x} AS tiles_x")
        .selectExpr("*", "explode(tiles_y) AS tile_y")
        .selectExpr("*", "explode(tiles_x) AS tile_x")
        .selectExpr(
            *locations.columns,
            *_TILE_KEY,
            f"tile_y = {to_tile_index('y')} AND tile_x = {to_tile_index('x')} AS is_own",
            "size(tiles_y) * size(tiles_x) > 1 AS is_shared",
        )
        .repartition(*group_cols, *_TILE_KEY)
        .sortWithinPartitions(*group_cols, *_TILE_KEY, *LOCATION_KEY)
    )


def _extract_locations(tiles: pa.Table, partition_cols: Sequence[str]) -> Spots:
    return Spots(
        get_group_ids(tiles, partition_cols),
        tiles["y"].to_numpy(),
        tiles["x"].to_numpy(),
    )


def _compute_local_clusters(
    locations: DataFrame, group_cols: Sequence[str], densities: Sequence[DensityParams]
) -> DataFrame:
    """Cluster each tile independently.

    Returns a row per core location, and one per owned border location and reachable local cluster.
    Neighbours are undercounted in the outer margin, so ``is_core`` can have false negatives there
    but no false positives. The tile that owns the location classifies it correctly.
    """
    partition_cols = [*group_cols, *_TILE_KEY]
    output_cols = [*locations.columns, "is_own", "is_shared"]
    radii = {density.radius_m for density in densities}

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, partition_cols):
            coords, weights = (
                _extract_locations(tiles, partition_cols),
                tiles["weight"].to_numpy(),
            )
            neighbour_counts = {
                radius: sum_weights_within_radius(coords, weights, radius)
                for radius in radii
            }
            for density in densities:
                is_core = neighbour_counts[density.radius_m] >= density.min_points
                yield from _cluster_tile_batch(
                    tiles.select(output_cols), coords, is_core, density
                ).to_batches()

    tiled = _partition_by_tile(locations, group_cols, margin_m=2 * max(radii))
    schema = (
        tiled.selectExpr(*output_cols, "first_id AS seed")
        .schema.add("is_core", "boolean")
        .add("radius_m", "integer")
        .add("min_points", "integer")
    )
    return tiled.mapInArrow(cluster_partition, schema)


def _cluster_tile_batch(
    tiles: pa.Table, coords: Spots, is_core: np.ndarray, density: DensityParams
) -> pa.Table:
    core_indices = np.flatnonzero(is_core)
    non_core_indices = np.flatnonzero(~is_core & tiles["is_own"].to_numpy())
    id_order = pc.sort_indices(tiles["first_id"].take(core_indices)).to_numpy()

    core_labels = find_connected_components(coords.take(core_indices), density.radius_m)
    min_rank = np.full(len(core_indices), len(core_indices))
    np.minimum.at(min_rank, core_labels[id_order], np.arange(len(core_indices)))
    border_indices, border_labels = find_labels_within_radius(
        coords.take(non_core_indices),
        coords.take(core_indices),
        core_labels,
        density.radius_m,
    )

    member_indices = np.concatenate([core_indices, non_core_indices[border_indices]])
    seed_indices = core_indices[
        id_order[min_rank[np.concatenate([core_labels, border_labels])]]
    ]
    local_clusters = tiles.take(member_indices).append_column(
        "seed", tiles["first_id"].take(seed_indices)
    )
    local_clusters = local_clusters.append_column(
        "is_core", pa.array(is_core[member_indices])
    )
    for name, value in density._asdict().items():
        local_clusters = local_clusters.append_column(
            name, pa.array(np.full(len(member_indices), value, dtype=np.int32))
        )
    return local_clusters
