"""Point-in-polygon lookup as an equi-join of positions with polygon edges.

Uses ray casting: a position is inside a polygon when an eastward ray from it crosses an odd number
of edges and it lies on none. Each edge is indexed by the grid cells from which such a ray can reach
it, so a position joins to only a few edges and is never tested against a whole polygon.

Sectors range from a few blocks to half a province. Each is therefore indexed at the grid ``level``
that suits its size and vertex count, and each position is looked up at every level in use.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanatlas.functions.geo import ROW_POSITION, Point, orientation
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns
from loanatlas.operators.polygons import explode_edges
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize_with_metrics, materialize_unless_scan

# Cells are 4 ** level degrees high. They are much wider, because rays are cast eastward.
LEVEL_BASE = 4
CELL_ASPECT = 16
# The finest cells match the coordinate precision. This limits a lookup to at most eleven levels.
FINEST_LEVEL = -8
# Bounds on a polygon's target number of grid rows, the square root of its vertex count. A polygon
# spans between one and LEVEL_BASE times that target.
MIN_ROWS, MAX_ROWS = 8, 256

CELL_KEY = ("level", "cell_y", "cell_x")


def cell_y(lat: str) -> str:
    """Return a SQL expression for the grid row of a latitude at the record's ``level``."""
    return f"floor({lat} / pow({LEVEL_BASE}, level))"


def cell_x(lon: str) -> str:
    """Return a SQL expression for the grid column of a longitude at the record's ``level``."""
    return f"floor({lon} / pow({LEVEL_BASE}, level) / {CELL_ASPECT})"


def explode_to_cells(edges: DataFrame, min_lon: str) -> DataFrame:
    """Explode each edge to the cells in its latitude range, from ``min_lon`` to its eastern end."""
    # Repartition so that a single task does not generate all the cells of one huge polygon.
    edges = edges.repartition("gforms", "x1", "y1")
    y_range = f"sequence({cell_y('least(y1, y2)')}, {cell_y('greatest(y1, y2)')})"
    x_range = f"sequence({cell_x(min_lon)}, {cell_x('greatest(x1, x2)')})"
    return edges.selectExpr("*", f"explode({y_range}) AS cell_y").selectExpr(
        "*", f"explode({x_range}) AS cell_x"
    )


@dataclass(frozen=True)
class EdgeGrid:
    """A grid index of polygon edges, materialized once and reused across lookups."""

    edges: DataFrame
    levels: Sequence[int]

    @classmethod
    def of(cls, polygons: DataFrame) -> "EdgeGrid":
        """Build the index from polygons with ``gforms`` and ``ring`` columns."""
        edges, metrics = materialize_with_metrics(
            explode_to_cells(explode_edges(with_level(polygons)), "west"),
            levels="collect_set(level)",
        )
        return cls(edges, sorted(metrics["levels"]) or [0])

    def at_each_level(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per grid level in use."""
        return df.selectExpr(
            "*", f"explode(array({', '.join(map(str, self.levels))})) AS level"
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Match distinct input rows to each nearby ``gforms`` and add an ``inside`` flag.

        Every row is returned at least once, with a null ``gforms`` if it has no match.
        """
        lon, lat = point = ROW_POSITION
        probes = self.at_each_level(df).selectExpr(
            "*", *to_select_exprs(cell_y=cell_y(lat), cell_x=cell_x(lon))
        )
        in_lat_range = f"{lat} >= least(y1, y2) AND {lat} <= greatest(y1, y2)"
        in_lon_range = f"{lon} >= west AND {lon} <= greatest(x1, x2)"
        joined = skew_join(
            probes,
            self.edges.drop("x0", "y0"),
            CELL_KEY,
            where=f"{in_lat_range} AND {in_lon_range}",
        )
        crosses = f"(y1 > {lat}) != (y2 > {lat}) AND (side > 0) = (y2 > y1)"
        touches = f"side = 0 AND {lon} >= least(x1, x2)"
        return (
            joined.selectExpr(
                "*",
                f"{orientation(Point('x1', 'y1'), Point('x2', 'y2'), point)} AS side",
            )
            .groupBy(*df.columns, "gforms")
            .agg(
                *to_aliased_columns(
                    inside=f"count_if({crosses}) % 2 = 1 AND count_if({touches}) = 0"
                )
            )
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add to each row the lowest ``gforms`` that strictly contains its position, if any.

        Positions are deduplicated first, so each is tested only once.
        """
        df = materialize_unless_scan(df)
        positions = df.select(*ROW_POSITION).dropna().distinct()
        matches = self.candidates(positions).filter("inside")
        sector_lookup = matches.groupBy(*ROW_POSITION).agg(
            *to_aliased_columns(gforms="min(gforms)")
        )
        return skew_join(df, sector_lookup, ROW_POSITION)


def with_level(polygons: DataFrame) -> DataFrame:
    """Return ``gforms`` and ``ring`` with each polygon's minimum longitude and grid level."""
    width, height = (
        f"array_max(ring.{axis}) - array_min(ring.{axis})" for axis in ("lon", "lat")
    )
    target_rows = f"least(greatest(sqrt(size(ring)), {MIN_ROWS}), {MAX_ROWS})"
    cell_height = f"greatest({width}, {height}) / {target_rows}"
    level = f"greatest(int(floor(log({LEVEL_BASE}, {cell_height}))), {FINEST_LEVEL})"
    # A generator keeps Spark from repeating these scans of the ring for each of its edges.
    return polygons.selectExpr(
        "gforms",
        "ring",
        f"inline(array(struct(array_min(ring.lon) AS west, {level} AS level)))",
    )
