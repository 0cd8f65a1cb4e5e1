"""Build one valid polygon per sector from individual vertex rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanatlas import schemas
from loanatlas.functions.geo import SRID, polygon_wkt
from loanatlas.functions.numbers import normalize_negative_zero
from loanatlas.functions.sql import to_select_exprs, to_column_map, to_aliased_columns
from loanatlas.kernels.rings import (
    convex_hull,
    is_degenerate,
    signed_area,
    has_self_intersection,
)
from loanatlas.operators.ordering import with_running_columns
from loanatlas.operators.skew import skew_join, split_skewed_groups
from loanatlas.scratch import materialize

STRETCH_POSITIONS = 10_000

_ENDPOINTS = {"head": "get(drawn, 0)", "tail": "get(drawn, size(drawn) - 1)"}
_CHUNK_SCHEMA = StructType().add("touches_itself", "boolean").add("hull", schemas.RING)
_SHAPE_SCHEMA = (
    StructType()
    .add("verdict", "string")
    .add("area", "double")
    .add("ring", schemas.RING)
)


def build_outlines(vertices: DataFrame) -> DataFrame:
    """Return each sector's attributes, row counts, outline classification and polygon ring.

    ``verdict`` is ``simple``, ``crossed`` (self-intersecting, so the ring is the convex hull) or
    ``degenerate`` (no ring). Rings are counter-clockwise and do not repeat their first vertex.
    """
    is_valid = "id_sector IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90"
    position = f"struct({normalize_negative_zero('lon')} AS lon, {normalize_negative_zero('lat')} AS lat)"
    validated_df = vertices.where("gforms IS NOT NULL").withColumns(
        to_column_map(
            vertex=f"IF({is_valid}, struct(id_sector, {position} AS position), NULL)"
        )
    )
    sector_aggs = {
        **{name: _first_non_null(name) for name in schemas.SECTOR_ATTRIBUTES},
        "source_rows": "count(*)",
        "unusable_rows": "count_if(vertex IS NULL)",
    }
    non_skewed_df, skewed_df = split_skewed_groups(validated_df, "gforms")
    sectors_df = (
        non_skewed_df.groupBy("gforms")
        .agg(
            *to_aliased_columns(
                **sector_aggs, drawn="sort_array(collect_set(vertex)).position"
            )
        )
        .withColumns(
            to_column_map(drawn="filter(drawn, (p, i) -> NOT p <=> get(drawn, i - 1))")
        )
        .selectExpr(
            "*",
            *to_select_exprs(
                **_ENDPOINTS, positions="bigint(size(drawn))", is_crossed="false"
            ),
        )
    )
    if skewed_df is not None:
        reduced_df = _reduce_skewed_outlines(skewed_df)
        sectors_df = sectors_df.unionByName(
            skewed_df.groupBy("gforms")
            .agg(*to_aliased_columns(**sector_aggs))
            .join(reduced_df, "gforms")
        )
    ring = "slice(drawn, 1, size(drawn) - int(was_closed AND NOT is_crossed))"
    return (
        sectors_df.selectExpr("*", "positions > 1 AND head = tail AS was_closed")
        .withColumn("shape", _build_shapes_udf(F.expr(ring), "is_crossed"))
        .selectExpr(
            "gforms",
            *sector_aggs,
            "positions - int(was_closed) AS ring_points",
            "was_closed",
            "shape.*",
        )
    )


def _first_non_null(attribute: str) -> str:
    candidate = f"IF(vertex IS NULL OR {attribute} IS NULL, NULL, struct(id_sector, {attribute}))"
    return f"min({candidate}).{attribute}"


def _reduce_skewed_outlines(skewed_df: DataFrame) -> DataFrame:
    """Build outlines for sectors too large for one task, checking them in chunks.

    Such a sector is almost always a default code shared by unrelated vertices. If any chunk
    self-intersects, the polygon is the convex hull, which can be computed from the per-chunk hulls.
    Otherwise the full outline is assembled, because the polygon must be a single value.
    """
    distinct_df = materialize(skewed_df.select("gforms", "vertex").distinct())
    ordered_df = with_running_columns(
        distinct_df, ["gforms"], ["vertex"], "place", before={"last": "vertex.position"}
    )
    deduped_vertex = (
        "IF(vertex.position <=> last, NULL, struct(place, vertex.position))"
    )
    chunks_df = materialize(
        ordered_df.groupBy(
            "gforms", *to_aliased_columns(stretch=f"place DIV {STRETCH_POSITIONS}")
        )
        .agg(
            *to_aliased_columns(
                drawn=f"sort_array(collect_list({deduped_vertex})).position"
            )
        )
        .withColumn("checked", _check_chunks("drawn"))
        .selectExpr("* EXCEPT (checked)", "checked.*", *to_select_exprs(**_ENDPOINTS))
    )
    intersection_flags_df = chunks_df.groupBy("gforms").agg(
        *to_aliased_columns(is_crossed="any(touches_itself)")
    )
    chunk_vertices = "struct(stretch, IF(is_crossed, hull, drawn) AS kept)"
    return (
        skew_join(chunks_df, intersection_flags_df, ["gforms"], "inner")
        .groupBy("gforms", "is_crossed")
        .agg(
            *to_aliased_columns(
                drawn=f"flatten(sort_array(collect_list({chunk_vertices})).kept)",
                head="min_by(head, IF(head IS NULL, NULL, stretch))",
                tail="max_by(tail, IF(tail IS NULL, NULL, stretch))",
                positions="sum(size(drawn))",
            )
        )
    )


def build_polygons(vertices: DataFrame) -> DataFrame:
    """Build the sector table, with one row per sector whose vertices enclose an area."""
    return (
        build_outlines(vertices)
        .where("verdict != 'degenerate'")
        .selectExpr(
            "gforms",
            *schemas.SECTOR_ATTRIBUTES,
            *to_select_exprs(
                method="IF(verdict = 'simple', 'ring', 'hull')",
                corners="bigint(size(ring))",
                area="area",
                wkt=polygon_wkt("ring"),
                srid=str(SRID),
                ring="ring",
            ),
        )
    )


def filter_operational_sectors(polygons: DataFrame) -> DataFrame:
    """Return the sectors served by promoters, excluding sector 0, a country-wide marker zone."""
    return polygons.where("gforms > 0 AND ring IS NOT NULL")


def explode_edges(polygons: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per edge (x1, y1) to (x2, y2), with previous vertex (x0, y0)."""
    prev_vertex = "ring[pmod(i - 1, size(ring))]"
    next_vertex = "ring[pmod(i + 1, size(ring))]"
    return polygons.selectExpr(
        "* EXCEPT (ring)",
        f"""inline(transform(ring, (corner, i) -> named_struct(
            'x0', {prev_vertex}.lon, 'y0', {prev_vertex}.lat,
            'x1', corner.lon, 'y1', corner.lat,
            'x2', {next_vertex}.lon, 'y2', {next_vertex}.lat
        )))""",
    )


def compare_sources(primary_df: DataFrame, csv_df: DataFrame) -> DataFrame:
    """Compare the polygons from the primary source with those from the fallback CSV export."""
    source_dfs = [
        polygons.selectExpr(
            "gforms",
            f"corners AS {prefix}_corners",
            f"area AS {prefix}_area",
            f"upper(promotor) AS {prefix}_promoter",
        )
        for prefix, polygons in (("primary", primary_df), ("csv", csv_df))
    ]
    presence = """CASE
        WHEN csv_corners IS NULL THEN 'only_primary'
        WHEN primary_corners IS NULL THEN 'only_csv'
        ELSE 'both'
    END"""
    promoter_changed = (
        f"IF({presence} = 'both', NOT primary_promoter <=> csv_promoter, NULL)"
    )
    return (
        source_dfs[0]
        .join(source_dfs[1], "gforms", "full")
        .selectExpr(
            "gforms",
            f"{presence} AS presence",
            *("primary_corners", "csv_corners", "primary_area", "csv_area"),
            f"{promoter_changed} AS promoter_changed",
        )
    )


def _ring_to_numpy(ring: pa.ListScalar) -> np.ndarray:
    return np.column_stack(
        [coordinate.to_numpy() for coordinate in ring.values.flatten()]
    )


def _corners(positions: np.ndarray) -> list[tuple[float, float]]:
    return list(map(tuple, positions.tolist()))


def _build_shapes(outlines: pa.Array, known_crossed: pa.Array) -> pa.Array:
    shapes = []
    for positions, self_intersects in zip(
        map(_ring_to_numpy, outlines), known_crossed.to_pylist()
    ):
        if is_degenerate(positions):
            shapes.append(("degenerate", None, None))
            continue
        self_intersects = self_intersects or has_self_intersection(positions)
        ring = convex_hull(positions) if self_intersects else positions
        area = signed_area(ring)
        vertices = _corners(ring if area > 0 else ring[::-1])
        shapes.append(("crossed" if self_intersects else "simple", abs(area), vertices))
    return pa.array(shapes, to_arrow_type(_SHAPE_SCHEMA))


# Marked nondeterministic so that Spark does not re-evaluate the UDF when filtering on ``verdict``.
_build_shapes_udf = F.arrow_udf(_build_shapes, _SHAPE_SCHEMA).asNondeterministic()


@F.arrow_udf(_CHUNK_SCHEMA)
def _check_chunks(stretches: pa.Array) -> pa.Array:
    # Exclude the last vertex from the self-intersection test, since it may close the ring.
    results = [
        (
            has_self_intersection(positions[:-1], closed=False),
            _corners(convex_hull(positions)),
        )
        for positions in map(_ring_to_numpy, stretches)
    ]
    return pa.array(results, to_arrow_type(_CHUNK_SCHEMA))
