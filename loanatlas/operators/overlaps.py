"""Detect overlapping sectors.

Two simple polygons overlap if and only if their boundaries cross, one enters the other at a point
of contact, or a vertex of one lies strictly inside the other. The first two cases are tested edge
by edge within grid cells, which distinguishes adjacent sectors from overlapping ones without
joining complete polygons.
"""

from pyspark.sql import DataFrame

from loanatlas.functions.geo import (
    ROW_POSITION,
    Point,
    points_equal,
    dot_product,
    orientation,
)
from loanatlas.functions.sql import to_aliased_columns
from loanatlas.operators.assignment import SectorMap
from loanatlas.operators.containment import CELL_KEY, explode_to_cells, with_level
from loanatlas.operators.polygons import explode_edges
from loanatlas.operators.skew import skew_join

_SECTOR_PAIR = ("least(own, gforms) AS gforms_a", "greatest(own, gforms) AS gforms_b")
# An edge's previous, start and end vertices, for the probe sector and for the matched sector.
_OWN_VERTICES = [Point(f"own_x{i}", f"own_y{i}") for i in range(3)]
_OTHER_VERTICES = [Point(f"x{i}", f"y{i}") for i in range(3)]


def find_overlaps(sector_map: SectorMap, clients_df: DataFrame) -> DataFrame:
    """Return overlapping sector pairs with the count and capital of clients located in both."""
    overlaps_df = _find_intersecting_outlines(sector_map).union(
        _find_nested_sectors(sector_map)
    )
    return (
        _aggregate_overlap_clients(sector_map, clients_df)
        .union(overlaps_df.selectExpr("*", "0L", "0D"))
        .groupBy("gforms_a", "gforms_b")
        .agg(
            *to_aliased_columns(
                contested="sum(clients)", contested_capital="sum(capital)"
            )
        )
    )


def _find_nested_sectors(sector_map: SectorMap) -> DataFrame:
    first_vertices_df = sector_map.sectors.selectExpr(
        "gforms AS own", "ring[0].lon AS longitud", "ring[0].lat AS latitud"
    )
    return (
        sector_map.grid.candidates(first_vertices_df)
        .filter("inside")
        .selectExpr(*_SECTOR_PAIR)
    )


def _find_intersecting_outlines(sector_map: SectorMap) -> DataFrame:
    alias_exprs = [
        f"{other} AS {own}"
        for pair in zip(_OTHER_VERTICES, _OWN_VERTICES)
        for other, own in zip(*pair)
    ]
    edges_df = explode_edges(
        with_level(sector_map.sectors).withColumnRenamed("level", "own_level")
    )
    probe_df = explode_to_cells(
        sector_map.grid.at_each_level(edges_df).filter("level >= own_level"),
        "least(x1, x2)",
    ).selectExpr(*CELL_KEY, "own_level", "gforms AS own", *alias_exprs)

    bboxes_intersect = " AND ".join(
        f"least({a}{axis}1, {a}{axis}2) <= greatest({b}{axis}1, {b}{axis}2)"
        for axis in "xy"
        for a, b in (("own_", ""), ("", "own_"))
    )
    dedup_condition = "(level > own_level OR gforms > own)"
    pairs_df = skew_join(
        probe_df,
        sector_map.grid.edges,
        CELL_KEY,
        "inner",
        f"{dedup_condition} AND {bboxes_intersect}",
    )
    # Few candidate edges intersect. Testing them in the aggregation keeps the join loop small.
    intersection_aggs = to_aliased_columns(
        crosses=f"any(own_ends < 0 AND {_classify_endpoint_sides(_OTHER_VERTICES, _OWN_VERTICES)} < 0)",
        enters=f"any({_enters_interior(_OWN_VERTICES, _OTHER_VERTICES)})",
        is_entered=f"any({_enters_interior(_OTHER_VERTICES, _OWN_VERTICES)})",
    )
    return (
        pairs_df.selectExpr(
            "*",
            *_SECTOR_PAIR,
            f"{_classify_endpoint_sides(_OWN_VERTICES, _OTHER_VERTICES)} AS own_ends",
        )
        .filter("own_ends <= 0")
        .groupBy("gforms_a", "gforms_b")
        .agg(*intersection_aggs)
        .filter("crosses OR enters OR is_entered")
        .select("gforms_a", "gforms_b")
    )


def _classify_endpoint_sides(edge: list[Point], line: list[Point]) -> str:
    """Build an expression: -1 if ``edge`` straddles ``line``, 0 if an endpoint is on it, else 1."""
    return f"{orientation(line[1], line[2], edge[1])} * {orientation(line[1], line[2], edge[2])}"


def _enters_interior(edge: list[Point], other_edge: list[Point]) -> str:
    """Build a predicate for an edge leaving a contact point with the other polygon on its left.

    Rings are counter-clockwise, so the edge's own polygon is also on its left and the two overlap.
    """
    (_, start, end), (prev_vertex, vertex, next_vertex) = edge, other_edge
    next_side = orientation(vertex, next_vertex, end)
    prev_side = orientation(vertex, prev_vertex, end)
    same_direction = f"{next_side} = 0 AND {dot_product(vertex, next_vertex, end)} > {dot_product(vertex, next_vertex, start)}"
    interior_on_left = f"({next_side} > 0 OR ({same_direction}))"
    return f"""CASE
        WHEN {orientation(start, end, vertex)} = 0 AND {dot_product(vertex, start, end)} <= 0
            AND NOT {points_equal(vertex, end)}
        THEN CASE {orientation(vertex, next_vertex, prev_vertex)}
            WHEN 1 THEN {next_side} >= 0 AND {prev_side} < 0
            WHEN -1 THEN {next_side} >= 0 OR {prev_side} < 0
            ELSE {interior_on_left}
        END
        ELSE {orientation(vertex, next_vertex, start)} = 0 AND {dot_product(start, vertex, next_vertex)} < 0 AND {interior_on_left}
    END"""


def _aggregate_overlap_clients(
    sector_map: SectorMap, clients_df: DataFrame
) -> DataFrame:
    """Sum clients and capital per set of containing sectors, then explode each set into pairs."""
    positions_df = (
        clients_df.filter("tiene_coordenadas")
        .groupBy(*ROW_POSITION)
        .agg(*to_aliased_columns(clients="count(*)", capital="sum(capital_concedido)"))
    )
    return (
        sector_map.grid.candidates(positions_df)
        .filter("inside")
        .groupBy(*positions_df.columns)
        .agg(*to_aliased_columns(claimants="sort_array(collect_list(gforms))"))
        .filter("size(claimants) > 1")
        .groupBy("claimants")
        .agg(*to_aliased_columns(clients="sum(clients)", capital="sum(capital)"))
        .selectExpr("*", "explode(claimants) AS gforms_a")
        .selectExpr(
            "gforms_a",
            "explode(filter(claimants, other -> other > gforms_a)) AS gforms_b",
            "clients",
            "capital",
        )
    )
