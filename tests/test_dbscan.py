"""Test tiled DBSCAN and nearest-target search against brute-force implementations."""

import numpy as np
import pyarrow as pa
import pytest

from loanatlas.kernels import lattice
from loanatlas.kernels.arrays import align_batches_to_groups
from loanatlas.operators import clusters
from loanatlas.operators.dbscan import DensityParams
from loanatlas.operators.proximity import GREAT_CIRCLE, MAP_PLANE, with_nearest_target
from tests.tables import DECEMBER, JANUARY, NOVEMBER, make_df, collect_sorted, settings

ASSIGNED_CLIENTS_SCHEMA = """
    gforms BIGINT, dpi STRING, longitud DOUBLE, latitud DOUBLE,
    fecha DATE, tiene_coordenadas BOOLEAN
"""
POSITIONS_SCHEMA = "id INT, longitud DOUBLE, latitud DOUBLE"
TARGETS_SCHEMA = "target INT, x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE"


def haversine_metres(origins, targets):
    (lon1, lat1), (lon2, lat2) = (
        np.radians(origins).T[:, :, None],
        np.radians(targets).T[:, None, :],
    )
    haversine = np.sin((lat2 - lat1) / 2) ** 2
    haversine = haversine + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))


def reference_dbscan(positions, params):
    """Run sequential DBSCAN in index order and return neighbour counts, labels and roles."""
    is_neighbour = haversine_metres(positions, positions) <= params.radius_m
    is_core = is_neighbour.sum(axis=1) >= params.min_points
    labels = np.full(len(positions), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            label, stack = labels.max() + 1, [seed]
            while stack:
                new_members = np.flatnonzero(is_neighbour[stack.pop()] & (labels < 0))
                labels[new_members] = label
                stack.extend(new_members[is_core[new_members]])
    roles = np.where(is_core, "core", np.where(labels < 0, "noise", "border"))
    return is_neighbour.sum(axis=1).tolist(), labels.tolist(), roles.tolist()


@pytest.fixture(scope="module")
def sectors():
    """Return points by sector: near-critical density, an 11 km line, duplicates and a tiny set."""
    rng = np.random.default_rng(5)
    scattered = rng.uniform(0, 0.024, (1_400, 2))
    linear = np.linspace(0, 0.07, 600)[:, None] + rng.normal(0, 2e-5, (600, 2))
    colocated = np.vstack([np.zeros((300, 2)), rng.normal(0, 0.001, (60, 2))])
    layouts = {1: scattered, 2: linear, 3: colocated, 4: np.zeros((7, 2))}
    return {
        gforms: np.round(rng.permutation(xy) + (-90.5, 17.7), 5)
        for gforms, xy in layouts.items()
    }


@pytest.fixture
def anchored(spark, sectors):
    rows = [
        (gforms, f"{i:04}", *position, JANUARY, True)
        for gforms, positions in sectors.items()
        for i, position in enumerate(positions.tolist())
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        yield clusters.anchor_clients(make_df(spark, ASSIGNED_CLIENTS_SCHEMA, rows))


@pytest.mark.usefixtures("either_size")
def test_labels_match_sequential_dbscan(anchored, sectors):
    expected = [
        (gforms, f"{i:04}", label, role)
        for gforms, positions in sectors.items()
        for i, (_, label, role) in enumerate(
            zip(*reference_dbscan(positions, DensityParams()))
        )
    ]
    assert {role for *_, role in expected} == {"core", "border", "noise"}
    labelled_df = clusters.label_clients(anchored)
    assert (
        collect_sorted(labelled_df, "gforms", "dpi", "cluster_id", "role") == expected
    )


def test_neighbour_counts_are_exact(anchored, sectors):
    expected = [
        count
        for xy in sectors.values()
        for count in reference_dbscan(xy, DensityParams())[0]
    ]
    actual = collect_sorted(
        clusters.measure_density(anchored), "gforms", "dpi", "neighbours"
    )
    assert [count for *_, count in actual] == expected


def test_density_sweep_matches_individual_runs(anchored, sectors):
    param_grid = [
        DensityParams(50, 3),
        DensityParams(150, 20),
        DensityParams(150, 1_000),
    ]
    expected = []
    for params in param_grid:
        runs = [reference_dbscan(positions, params) for positions in sectors.values()]
        roles = [role for run in runs for role in run[2]]
        cluster_count = sum(max(labels) + 1 for _, labels, _ in runs)
        expected.append(
            (*params, cluster_count, *map(roles.count, ("core", "border", "noise")))
        )
    assert (
        collect_sorted(
            clusters.compare_densities(anchored, param_grid).drop("largest_core")
        )
        == expected
    )


def test_client_counts_once_per_sector_and_label_applies_to_earlier_months(spark):
    rows = [(1, f"{n}", -90.0, 15.0, JANUARY, True) for n in range(8)]
    rows += [
        (1, "0", -90.2, 15.2, NOVEMBER, True),
        (1, "0", -90.0, 15.0, DECEMBER, False),
    ]
    rows += [
        (2, f"{n}", -91.0, 15.0, day, True)
        for n in range(1, 6)
        for day in (NOVEMBER, DECEMBER)
    ]
    labelled_df = clusters.label_clients(
        clusters.anchor_clients(make_df(spark, ASSIGNED_CLIENTS_SCHEMA, rows))
    )
    members = collect_sorted(labelled_df.filter("cluster_id = 0"), "dpi", "fecha")
    assert members == [("0", NOVEMBER), *((f"{n}", JANUARY) for n in range(8))]


def test_dense_grid_is_clustered_without_pairwise_comparison():
    y, x = np.indices((300, 300)).reshape(2, -1) + [[1_500_000], [-9_000_000]]
    points = lattice.Spots(np.zeros_like(y), y, x)
    counts = lattice.sum_weights_within_radius(points, np.ones_like(y), 100)
    positions = np.column_stack([x, y]) / 1e5
    sample_indices = [0, 12_345, 45_150]
    is_neighbour = haversine_metres(positions[sample_indices], positions) <= 100
    assert counts[sample_indices].tolist() == is_neighbour.sum(axis=1).tolist()
    assert not lattice.find_connected_components(points, 100).any()


@pytest.mark.parametrize("batch_size", [1, 2, 3, 20])
def test_batches_are_aligned_to_tile_boundaries(batch_size):
    tiles = [1, 1, 1, 1, 2, 3, 3, 3, 4]
    batches = pa.table({"tile": tiles}).to_batches(batch_size)
    aligned_batches = [
        table["tile"].to_pylist()
        for table in align_batches_to_groups(batches, ["tile"])
    ]
    assert sum(aligned_batches, []) == tiles
    assert sum(len(set(batch)) for batch in aligned_batches) == len(set(tiles))


@pytest.fixture(scope="module")
def town_and_country():
    """Return positions and targets in one dense area with a few outliers, plus segment vectors."""
    rng = np.random.default_rng(6)

    def generate_points(count):
        dense_points = rng.normal((-90.5, 14.6), 0.01, (count, 2))
        return np.round(
            np.vstack([dense_points, rng.uniform((-92, 14), (-88, 18), (15, 2))]), 5
        )

    return generate_points(300), generate_points(500), rng.normal(0, 0.002, (515, 2))


def search(spark, positions, starts, ends, metric):
    rows = [(i, *position) for i, position in enumerate(positions.tolist())]
    targets = [(i, *xy) for i, xy in enumerate(np.hstack([starts, ends]).tolist())]
    nearest_df = with_nearest_target(
        make_df(spark, POSITIONS_SCHEMA, rows),
        make_df(spark, TARGETS_SCHEMA, targets),
        metric,
    )
    _, target_ids, distances_m = zip(
        *collect_sorted(nearest_df, "id", "target", "distance_m")
    )
    return list(target_ids), list(distances_m)


def assert_nearest(actual, distances_m):
    min_distances_m = distances_m.min(axis=1)
    assert (
        actual[0]
        == (distances_m <= min_distances_m[:, None] + 1e-6).argmax(axis=1).tolist()
    )
    assert actual[1] == pytest.approx(min_distances_m.tolist(), abs=1e-7)


@pytest.mark.usefixtures("either_size")
def test_finds_nearest_point_at_any_distance(spark, town_and_country):
    positions, targets, _ = town_and_country
    positions = np.vstack([positions, positions[:9]])
    targets = np.vstack([targets, targets[:50]])
    actual = search(spark, positions, targets, targets, GREAT_CIRCLE)
    assert_nearest(actual, haversine_metres(positions, targets))


def test_finds_nearest_segment_with_distant_start_point(spark, town_and_country):
    positions, starts, displacements = town_and_country
    ends = starts + displacements
    ends[-3:] = starts[:3]
    offsets = positions[:, None] - starts
    directions = ends - starts
    fractions = np.clip(
        (offsets * directions).sum(axis=2) / (directions**2).sum(axis=1), 0, 1
    )
    distances_m = (
        np.linalg.norm(offsets - fractions[:, :, None] * directions, axis=2) * 111_000
    )
    assert_nearest(search(spark, positions, starts, ends, MAP_PLANE), distances_m)


def test_nearest_target_is_null_without_targets(spark):
    empty_targets = np.empty((0, 2))
    assert search(
        spark, np.array([[-90.0, 15.0]]), empty_targets, empty_targets, GREAT_CIRCLE
    ) == ([None], [None])
