"""Spatial joins: radius search and nearest-neighbour search with no distance limit.

The nearest-neighbour search traverses a pyramid of square grid cells from coarse to fine. At each
level, a position cell keeps only the target cells that could contain the nearest target for one of
its positions. Per-position distances are computed only for the candidates left after the finest
level, so the cost scales with the number of positions rather than positions times targets.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanatlas.functions import geo
from loanatlas.functions.geo import ROW_POSITION, Point
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import run_concurrently, materialize, materialize_with_metrics

# Distances that differ by less than this many metres are ties.
TIE_TOLERANCE_M = 1e-6

# The finest cells are 2 ** -13 degrees (14 m) wide. A level is the number of bits dropped from a
# cell index. Each level's cells are four times as wide as the next's; the first covers the globe.
FINEST_CELL_DEGREES = 2.0**-13
LEVEL_STEP = 2
LEVELS = range(22, -1, -LEVEL_STEP)
# Stop refining once the average target's cell contains about this many targets.
TARGETS_PER_CELL = 24

_START = Point("x1", "y1")
_END = Point("x2", "y2")
_POSITION_CELL = ("px", "py")
_TARGET_CELL = ("tx", "ty")


class DistanceMetric(NamedTuple):
    """A point-to-segment distance function in metres, with an upper bound on metres per degree."""

    distance: Callable[[Point, Point, Point], str]
    metres_per_degree: float


# Great-circle distance, for point targets.
GREAT_CIRCLE = DistanceMetric(
    lambda point, start, _: geo.haversine_m(point, start), geo.SPHERE_METRES_PER_DEGREE
)
# Planar distance in longitude and latitude, for line segment targets.
MAP_PLANE = DistanceMetric(
    lambda *points: f"{geo.degrees_to_segment(*points)} * {geo.MAP_METRES_PER_DEGREE}D",
    geo.MAP_METRES_PER_DEGREE,
)


def join_within_distance(
    positions_df: DataFrame,
    centres_df: DataFrame,
    centre: Point,
    radius_deg: float,
    where: str,
    how: str,
) -> DataFrame:
    """Join positions to centres on ``where``, which must only match pairs within ``radius_deg``.

    Each centre is replicated to the grid cells that its search area intersects (at most four).
    """

    def to_cell_index(coordinate: str) -> str:
        return f"floor(({coordinate}) / {2 * radius_deg}D)"

    for name, coord in zip(_POSITION_CELL, centre):
        cell_range = f"sequence({to_cell_index(f'{coord} - {radius_deg}D')}, {to_cell_index(f'{coord} + {radius_deg}D')})"
        centres_df = centres_df.selectExpr("*", f"explode({cell_range}) AS {name}")
    indexed_df = positions_df.selectExpr(
        "*", *to_select_exprs(px=to_cell_index("longitud"), py=to_cell_index("latitud"))
    )
    return skew_join(indexed_df, centres_df, _POSITION_CELL, how, where).drop(
        *_POSITION_CELL
    )


def with_nearest_target(
    rows: DataFrame, targets: DataFrame, metric: DistanceMetric
) -> DataFrame:
    """Add the nearest ``target`` and its ``distance_m`` to rows that have a position.

    ``targets`` contains ``target`` and a segment from (x1, y1) to (x2, y2). Ties are broken by the
    smallest ``target``. Both new columns are null only if ``targets`` is empty.
    """
    (rows, extent), (targets, pyramid_df) = run_concurrently(
        rows.sparkSession,
        partial(_index_positions, rows),
        partial(_index_targets, targets),
    )
    levels = _select_search_levels(pyramid_df, extent)
    # Index positions one level finer than targets to tighten the distance bounds.
    finer_levels = {level: max(level - LEVEL_STEP, 0) for level in levels}
    position_cells_df = materialize(
        _explode_levels(rows, _POSITION_CELL, set(finer_levels.values())).distinct()
    )

    # Refine and prune (position cell, target cell) pairs at each level, starting from the root cell.
    position_level = finer_levels[levels[0]]
    target_level = LEVELS[0]
    root_cell = to_select_exprs(
        tx=f"shiftright(px, {target_level})", ty=f"shiftright(py, {target_level})"
    )
    pairs_df = _filter_level(position_cells_df, position_level).selectExpr(
        "*", *root_cell
    )
    for level in levels:
        if bits := position_level - finer_levels[level]:
            pairs_df = _split(
                pairs_df,
                _filter_level(position_cells_df, finer_levels[level]),
                _POSITION_CELL,
                bits,
            )
        pairs_df = _split(
            pairs_df,
            _filter_level(pyramid_df, level),
            _TARGET_CELL,
            target_level - level,
        )
        position_level = finer_levels[level]
        target_level = level
        pairs_df = _prune_candidates(pairs_df, position_level, metric).select(
            *_POSITION_CELL, *_TARGET_CELL
        )
    pairs_df = _split(
        pairs_df, targets.selectExpr("*", "0D AS radius"), _TARGET_CELL, target_level
    )
    candidates_df = _prune_candidates(pairs_df, position_level, metric).drop(
        *_TARGET_CELL
    )

    nearest_df = _select_nearest_candidate(rows, candidates_df, position_level, metric)
    return skew_join(rows, nearest_df, ROW_POSITION).drop(*_POSITION_CELL)


def _index_positions(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with their finest-level cell index, and their spatial extent in cells."""
    rows, metrics = materialize_with_metrics(
        _with_finest_cell(rows, ROW_POSITION, _POSITION_CELL),
        extent="greatest(max(px) - min(px), max(py) - min(py), 0)",
    )
    return rows, metrics["extent"]


def _index_targets(targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated targets with their finest-level cell index, and their grid pyramid.

    For each level and non-empty cell, the pyramid stores a representative target point as a
    zero-length segment, and a bounding ``radius`` around it that covers all targets in the cell.
    """
    distinct_df = targets.groupBy(*_START, *_END).agg(
        *to_aliased_columns(target="min(target)")
    )
    targets = materialize(_with_finest_cell(distinct_df, _START, _TARGET_CELL))
    x, y = "min(x1)", "min_by(y1, x1)"
    max_dx = f"greatest(max(greatest(x1, x2)) - {x}, {x} - min(least(x1, x2)))"
    max_dy = f"greatest(max(greatest(y1, y2)) - {y}, {y} - min(least(y1, y2)))"
    cell_aggs = to_aliased_columns(
        x1=x, y1=y, x2=x, y2=y, radius=f"hypot({max_dx}, {max_dy})", targets="count(*)"
    )
    indexed_df = _explode_levels(targets, _TARGET_CELL, LEVELS, *_START, *_END)
    return targets, materialize(
        indexed_df.groupBy("level", *_TARGET_CELL).agg(*cell_aggs)
    )


def _with_finest_cell(
    rows: DataFrame, point: Point, cell_cols: tuple[str, str]
) -> DataFrame:
    index_exprs = (
        f"floor(({coord} + 180) / {FINEST_CELL_DEGREES}D)" for coord in point
    )
    return rows.selectExpr("*", *to_select_exprs(**dict(zip(cell_cols, index_exprs))))


def _coarsen_cell(cell_cols: tuple[str, str], bits: int | str) -> list[str]:
    return [f"shiftright({name}, {bits}) AS {name}" for name in cell_cols]


def _explode_levels(
    rows: DataFrame, cell_cols: tuple[str, str], levels: Iterable[int], *extra_cols: str
) -> DataFrame:
    exploded_df = rows.selectExpr(
        "*", f"explode(array({', '.join(map(str, levels))})) AS level"
    )
    return exploded_df.selectExpr(
        "level", *_coarsen_cell(cell_cols, "level"), *extra_cols
    )


def _filter_level(cells_df: DataFrame, level: int) -> DataFrame:
    return cells_df.filter(f"level = {level}").drop("level")


def _select_search_levels(pyramid_df: DataFrame, extent: int) -> list[int]:
    """Return the levels from the finest with few cells to the first with few targets per cell.

    The last level's cells are never much wider than the ``extent`` of the positions.
    """
    stats_df = pyramid_df.groupBy("level").agg(
        *to_aliased_columns(
            cells="count(*)", crowding="sum(pow(targets, 2)) / sum(targets)"
        )
    )
    stats_by_level = {row.level: row for row in stats_df.collect()}
    coarse_levels = [
        level for level, row in stats_by_level.items() if row.cells <= TARGETS_PER_CELL
    ]
    sparse_levels = [
        level
        for level, row in stats_by_level.items()
        if row.crowding <= TARGETS_PER_CELL
    ]
    last_level = min(
        max(sparse_levels, default=0), extent.bit_length() // LEVEL_STEP * LEVEL_STEP
    )
    first_level = max(min(coarse_levels, default=0), last_level)
    return [level for level in LEVELS if last_level <= level <= first_level]


def _split(
    pairs_df: DataFrame, children_df: DataFrame, cell_cols: tuple[str, str], bits: int
) -> DataFrame:
    """Expand one side of each pair into its children, whose cell indexes have ``bits`` more bits."""
    parent_cols = {name: f"parent_{name}" for name in cell_cols}
    indexed_df = children_df.selectExpr(
        "*",
        *(
            f"shiftright({name}, {bits}) AS {parent}"
            for name, parent in parent_cols.items()
        ),
    )
    join_keys = list(parent_cols.values())
    return skew_join(
        pairs_df.withColumnsRenamed(parent_cols), indexed_df, join_keys, "inner"
    ).drop(*join_keys)


def _prune_candidates(
    pairs_df: DataFrame, level: int, metric: DistanceMetric
) -> DataFrame:
    """Drop candidates that cannot be the nearest to any point in the position cell."""
    width = FINEST_CELL_DEGREES * 2**level
    centre = Point(*(f"(({name} + 0.5D) * {width}D - 180)" for name in _POSITION_CELL))
    margin = f"(radius + {width * 2**0.5}D) * {metric.metres_per_degree}D + {2 * TIE_TOLERANCE_M}"
    return (
        pairs_df.selectExpr("*", f"{metric.distance(centre, _START, _END)} AS distance")
        .selectExpr("*", "min(distance) OVER (PARTITION BY px, py) AS shortest")
        .filter(f"distance <= shortest + {margin}")
        .drop("distance", "shortest", "radius")
    )


def _select_nearest_candidate(
    rows: DataFrame, candidates_df: DataFrame, level: int, metric: DistanceMetric
) -> DataFrame:
    positions_df = rows.select(*ROW_POSITION, *_POSITION_CELL).distinct()
    indexed_df = positions_df.selectExpr(
        *ROW_POSITION, *_coarsen_cell(_POSITION_CELL, level)
    )
    return (
        skew_join(indexed_df, candidates_df, _POSITION_CELL, "inner")
        .selectExpr(
            *ROW_POSITION,
            "target",
            f"{metric.distance(ROW_POSITION, _START, _END)} AS m",
        )
        .selectExpr(
            "*", f"min(m) OVER (PARTITION BY {', '.join(ROW_POSITION)}) AS shortest"
        )
        .filter(f"m <= shortest + {TIE_TOLERANCE_M}")
        .groupBy(*ROW_POSITION)
        .agg(*to_aliased_columns(target="min(target)", distance_m="min(m)"))
    )
