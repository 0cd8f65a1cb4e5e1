"""Test outlines, containment and overlaps on a coarse lattice, where boundary cases are common."""

import math
import random
from itertools import combinations, groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas import schemas
from loanatlas.kernels import rings
from loanatlas.operators import polygons
from loanatlas.operators.overlaps import find_overlaps
from tests import exact_geometry as exact
from tests.tables import box, make_df, collect_sorted, make_sector_map, make_vertices

CLIENT_SCHEMA = """
    dpi STRING, longitud DOUBLE, latitud DOUBLE, tiene_coordenadas BOOLEAN, cod_promotor BIGINT
"""

ring_strategy = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=12
)


def degrees(point):
    """Convert a lattice point to decimal degrees that doubles cannot represent exactly."""
    return round(-90.7 + point[0] * 0.0013, 5), round(14.1 + point[1] * 0.0007, 5)


def drop_repeated_vertices(vertices):
    ring = [position for position, _ in groupby(vertices)]
    return ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring


def generate_simple_rings(rng, count, size, spread):
    simple_rings = []
    while len(simple_rings) < count:
        x, y = rng.randrange(spread), rng.randrange(spread)
        vertex_indices = range(rng.randint(3, 7))
        ring = [
            (x + rng.randint(0, size), y + rng.randint(0, size)) for _ in vertex_indices
        ]
        if (
            ring == drop_repeated_vertices(ring)
            and exact.classify_ring(ring) == "simple"
        ):
            simple_rings.append(ring)
    return simple_rings


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(3)
    small_rings = generate_simple_rings(rng, 70, 3, 9)
    large_rings = generate_simple_rings(rng, 4, 40, 2)
    return dict(enumerate([*small_rings, small_rings[0][::-1], *large_rings], 1))


def rings_to_degrees(shapes):
    return {gforms: list(map(degrees, ring)) for gforms, ring in shapes.items()}


@given(ring_strategy)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
def test_ring_classification_and_convex_hull_match_brute_force(vertices):
    ring = drop_repeated_vertices(vertices)
    positions = np.array([degrees(point) for point in ring])
    assert rings.is_degenerate(positions) == (exact.classify_ring(ring) == "degenerate")
    if not rings.is_degenerate(positions):
        assert rings.has_self_intersection(positions) == (
            exact.classify_ring(ring) == "crossed"
        )
        hull = rings.convex_hull(positions)
        assert sorted(map(tuple, hull)) == sorted(
            map(degrees, exact.hull_vertices(ring))
        )
        assert rings.signed_area(hull) > 0


def test_self_intersection_check_scales_to_100k_vertices():
    side = [(0.0, step * 1e-5) for step in range(50_000)]
    ring = np.array([*side, *((1.0, lat) for _, lat in reversed(side))])
    assert not rings.has_self_intersection(ring)
    ring[70_000, 0] = 0.0
    assert rings.has_self_intersection(ring)


@pytest.mark.usefixtures("either_size")
def test_outlines_are_ordered_deduplicated_and_classified(spark, monkeypatch):
    monkeypatch.setattr(polygons, "STRETCH_POSITIONS", 8)
    rng = random.Random(4)
    circle = [
        (math.cos(step * math.pi / 20), math.sin(step * math.pi / 20))
        for step in range(40)
    ]
    random_points = [(rng.uniform(0.1, 0.9), rng.uniform(0.1, 0.9)) for _ in range(40)]
    rows = make_vertices(
        {
            1: [(0, 0), (0, 0), (0, 2), (2, 2), (2, 1), (2, 0), (0, 0)],
            2: [(0, 0), (2, 2), (2, 0), (1, 0), (0, 2)],
            3: [(0.1, 0.1), (0.3, 0.3), (0.2, 0.2)],
            4: [(200, 0), (math.nan, 0), (None, 1)] * 8,
            5: [*circle, circle[0]],
            6: [*box(0, 0, 1, 1), *random_points, (0, 0)],
            7: [(0, 0), (1, 1)] * 20,
            None: box(0, 0, 1, 1),
        }
    )
    vertices_df = make_df(
        spark, schemas.RAW_VERTICES, rng.sample(rows * 2, 2 * len(rows))
    )
    columns = ("source_rows", "unusable_rows", "ring_points", "was_closed", "verdict")
    outlines_df = polygons.build_outlines(vertices_df)
    assert collect_sorted(
        outlines_df, "gforms", *columns, "array_size(ring)", "round(area, 2)"
    ) == [
        (1, 14, 0, 5, True, "simple", 5, 4.0),
        (2, 10, 0, 5, False, "crossed", 4, 4.0),
        (3, 6, 0, 3, False, "degenerate", None, None),
        (4, 48, 48, 0, False, "degenerate", None, None),
        (5, 82, 0, 40, True, "simple", 40, 3.13),
        (6, 90, 0, 44, True, "crossed", 4, 1.0),
        (7, 80, 0, 40, False, "degenerate", None, None),
    ]


def test_attributes_use_first_non_null_value_from_valid_rows(spark):
    rows = make_vertices({1: [(0, 0), (1, 0), (0, 1)]})
    rows[0] |= {"promotor": None}
    rows += [rows[1] | {"promotor": "A"}, rows[2] | {"region": "R"}]
    rows += [rows[0] | {"promotor": "unusable", "lat": 91.0}]
    polygons_df = polygons.build_polygons(make_df(spark, schemas.RAW_VERTICES, rows))
    wkt = "POLYGON ((0.0 0.0, 1.0 0.0, 0.0 1.0, 0.0 0.0))"
    assert collect_sorted(polygons_df, "promotor", "region", "nomina", "wkt") == [
        ("A", "R", None, wkt)
    ]


@pytest.mark.usefixtures("either_size")
def test_locate_returns_lowest_sector_id_strictly_containing_point(spark, shapes):
    points = list(product(range(-1, 30), repeat=2))
    rows = [(i, *degrees(point)) for i, point in enumerate(points)]
    located_df = make_sector_map(spark, rings_to_degrees(shapes)).grid.locate(
        make_df(spark, "id INT, longitud DOUBLE, latitud DOUBLE", rows)
    )
    expected = [
        min(
            (gforms for gforms, ring in shapes.items() if exact.contains(ring, point)),
            default=None,
        )
        for point in points
    ]
    assert collect_sorted(located_df, "id", "gforms") == list(enumerate(expected))


@pytest.mark.usefixtures("either_size")
def test_sector_assignment_preserves_duplicate_rows(spark):
    rows = [(dpi, -90.0, 15.0, True, None) for dpi in "122333"]
    assigned_df = make_sector_map(spark, {5: box(-91, 14, -89, 16)}).assign(
        make_df(spark, CLIENT_SCHEMA, rows)
    )
    assert collect_sorted(assigned_df) == [(*row, "polygon", 5) for row in rows]


def test_overlaps_exclude_polygons_that_only_touch(spark, shapes):
    points = list(product(range(12), repeat=2))
    clients_df = make_df(
        spark,
        "longitud DOUBLE, latitud DOUBLE, tiene_coordenadas BOOLEAN, capital_concedido DOUBLE",
        [
            (*degrees(point), has_coords, 10.0)
            for point in points
            for has_coords in (True, True, False)
        ],
    )
    sector_points = {
        gforms: {point for point in points if exact.contains(ring, point)}
        for gforms, ring in shapes.items()
    }
    expected = [
        (
            a,
            b,
            2 * len(sector_points[a] & sector_points[b]),
            20.0 * len(sector_points[a] & sector_points[b]),
        )
        for a, b in combinations(shapes, 2)
        if exact.rings_overlap(shapes[a], shapes[b])
    ]
    assert (
        collect_sorted(
            find_overlaps(make_sector_map(spark, rings_to_degrees(shapes)), clients_df)
        )
        == expected
    )


def test_assignment_falls_back_to_promoter_code_only_without_valid_coordinates(spark):
    sector_map = make_sector_map(
        spark, {0: box(-92, 14, -89, 17), 1: box(-91, 15, -90, 16), 2: box(0, 0, 1, 1)}
    )
    clients = [
        ("inside", -90.5, 15.5, True, 2),
        ("marker", None, None, False, 0),
        ("on border", -91.0, 15.5, True, 1),
        ("unflagged", -90.5, 15.5, False, 2),
        ("unknown", None, None, False, 9),
    ]
    assert collect_sorted(
        sector_map.assign(make_df(spark, CLIENT_SCHEMA, clients)),
        "dpi",
        "route",
        "gforms",
    ) == [
        ("inside", "polygon", 1),
        ("marker", "none", None),
        ("on border", "none", None),
        ("unflagged", "code", 2),
        ("unknown", "none", None),
    ]
