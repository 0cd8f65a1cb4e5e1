"""Fixed-radius neighbour search on the coordinate lattice, without enumerating neighbour pairs.

Within each latitude row, a point's neighbours form a contiguous range of the sorted points. A
radius of 100 m spans 179 rows, so each point needs at most that many range searches regardless
of local density.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanatlas.functions.geo import EARTH_RADIUS_M, STEPS_PER_DEGREE
from loanatlas.kernels.union_find import union_sets

STEP_RADIANS = math.radians(1 / STEPS_PER_DEGREE)
# Larger than any coordinate in steps, so that (major, minor) packs into one sortable integer.
STRIDE = 1 << 28


class Spots(NamedTuple):
    """Distinct points in lattice steps, sorted by tile, then ``y``, then ``x``."""

    tile: np.ndarray
    y: np.ndarray
    x: np.ndarray

    def take(self, indices: np.ndarray) -> "Spots":
        """Return the points at the given indices, which must be in ascending order."""
        return Spots(self.tile[indices], self.y[indices], self.x[indices])


def radius_in_steps(radius_m: float) -> int:
    """Return the maximum north-south offset of a neighbour, in lattice steps."""
    return int(radius_m / EARTH_RADIUS_M / STEP_RADIANS)


def _iter_neighbour_ranges(
    points: Spots, candidates: Spots, radius_m: float, southwards: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield point indices with the [start, stop) ranges of ``candidates`` within their radius."""
    radius_steps = radius_in_steps(radius_m)
    row_keys, row_starts, candidate_rows = np.unique(
        candidates.tile * STRIDE + candidates.y, return_index=True, return_inverse=True
    )
    candidate_keys = candidate_rows * STRIDE + candidates.x
    point_row_keys = points.tile * STRIDE + points.y
    point_cos = np.cos(points.y * STEP_RADIANS)
    row_cos = np.cos(candidates.y[row_starts] * STEP_RADIANS)
    # Solve the haversine formula for the maximum longitude term at each row offset.
    lat_terms = np.sin(np.arange(radius_steps + 1) * STEP_RADIANS / 2) ** 2
    max_lon_terms = np.maximum(
        math.sin(radius_m / EARTH_RADIUS_M / 2) ** 2 - lat_terms, 0
    )

    indices = np.arange(len(point_row_keys))
    row = np.searchsorted(row_keys, point_row_keys - radius_steps * southwards)
    row_stop = np.searchsorted(row_keys, point_row_keys + radius_steps, side="right")
    while (is_active := row < row_stop[indices]).any():
        indices, row = indices[is_active], row[is_active]
        hav_lon = max_lon_terms[np.abs(row_keys[row] - point_row_keys[indices])] / (
            point_cos[indices] * row_cos[row]
        )
        half_width = (2 * np.arcsin(np.sqrt(hav_lon)) / STEP_RADIANS).astype(np.int64)
        centre = row * STRIDE + points.x[indices]
        start = np.searchsorted(candidate_keys, centre - half_width)
        stop = np.searchsorted(candidate_keys, centre + half_width, side="right")
        has_neighbours = start < stop
        yield indices[has_neighbours], start[has_neighbours], stop[has_neighbours]
        row = row + 1


def sum_weights_within_radius(
    points: Spots, weights: np.ndarray, radius_m: float
) -> np.ndarray:
    """For each point, sum the weights of same-tile points within the radius, including itself."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    totals = np.zeros(len(weights), dtype=np.int64)
    for indices, start, stop in _iter_neighbour_ranges(points, points, radius_m):
        totals[indices] += prefix_sums[stop] - prefix_sums[start]
    return totals


def find_connected_components(points: Spots, radius_m: float) -> np.ndarray:
    """Connect points within the radius and label each with the lowest index in its component."""
    num_points = len(points.x)
    roots = np.arange(num_points)
    range_ends = np.arange(num_points)
    for indices, start, stop in _iter_neighbour_ranges(
        points, points, radius_m, southwards=False
    ):
        roots = union_sets(roots, indices, start)
        np.maximum.at(range_ends, start, stop - 1)
    # All points in a range share a neighbour, so union each one with the next.
    linked_indices = np.flatnonzero(
        np.maximum.accumulate(range_ends) > np.arange(num_points)
    )
    return union_sets(roots, linked_indices, linked_indices + 1)


def find_labels_within_radius(
    points: Spots, candidates: Spots, labels: np.ndarray, radius_m: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (point index, label) pairs for the ``candidates`` within each point's radius.

    This visits every neighbour, so use it only for points known to have few neighbours.
    """
    pairs = [np.empty(0, dtype=np.int64)]
    for indices, start, stop in _iter_neighbour_ranges(points, candidates, radius_m):
        for offset in range((stop - start).max(initial=0)):
            pairs.append(
                indices * STRIDE + labels[np.minimum(start + offset, stop - 1)]
            )
    return np.divmod(np.unique(np.concatenate(pairs)), STRIDE)
