"""Validity checks and convex hull for a polygon ring, given as an array of (lon, lat) rows."""

from collections.abc import Iterator

import numpy as np

from loanatlas.functions.geo import COORDINATE_TOLERANCE

FAN_OUT = 8
PAIR_BATCH_SIZE = 4096


def _orientation(start, end, point):
    """:func:`loanatlas.functions.geo.orientation` for (lon, lat) pairs of scalars or arrays."""
    ux, uy = end[0] - start[0], end[1] - start[1]
    vx, vy = point[0] - start[0], point[1] - start[1]
    cross = ux * vy - uy * vx
    tolerance = (abs(ux) + abs(uy) + abs(vx) + abs(vy)) * COORDINATE_TOLERANCE
    return 1 * (cross > tolerance) - 1 * (cross < -tolerance)


def is_degenerate(positions: np.ndarray) -> bool:
    """Return whether there are fewer than three positions or all of them are collinear."""
    if len(positions) < 3:
        return True
    farthest = positions[np.abs(positions - positions[0]).sum(axis=1).argmax()]
    return not _orientation(positions[0], farthest, positions.T).any()


def _find_overlapping_boxes(mins: np.ndarray, maxs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield index pairs i <= j of intersecting boxes, using a bounding volume hierarchy.

    Consecutive edges of a ring are spatially close, so distant subtrees are pruned early and
    the running time stays near linear.
    """
    levels = [(mins, maxs)]
    while len(mins) > FAN_OUT:
        starts = np.arange(0, len(mins), FAN_OUT)
        mins = np.minimum.reduceat(mins, starts)
        maxs = np.maximum.reduceat(maxs, starts)
        levels.append((mins, maxs))
    children = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(levels) - 1, np.zeros((2, 1), dtype=np.int64))]
    while stack:
        level, parents = stack.pop()
        mins, maxs = levels[level]
        pairs = (parents[:, :, None] * FAN_OUT + children).reshape(2, -1)
        i, j = pairs = pairs[:, (pairs[0] <= pairs[1]) & (pairs[1] < len(mins))]
        pairs = pairs[:, ((mins[i] <= maxs[j]) & (mins[j] <= maxs[i])).all(axis=1)]
        if level == 0:
            yield pairs
            continue
        for offset in range(0, pairs.shape[1], PAIR_BATCH_SIZE):
            stack.append((level - 1, pairs[:, offset : offset + PAIR_BATCH_SIZE]))


def has_self_intersection(positions: np.ndarray, closed: bool = True) -> bool:
    """Return whether any two non-adjacent edges touch or cross.

    In a non-degenerate ring, this also detects an edge that doubles back on the previous one.
    If ``closed`` is false, the last position is not connected to the first.
    """
    path = np.vstack([positions, positions[:1]]) if closed else positions
    start, end = path[:-1], path[1:]
    max_gap = len(start) - (2 if closed else 1)
    for pairs in _find_overlapping_boxes(
        np.minimum(start, end), np.maximum(start, end)
    ):
        gap = pairs[1] - pairs[0]
        i, j = pairs[:, (gap > 1) & (gap <= max_gap)]
        a = start[i].T
        b = end[i].T
        c = start[j].T
        d = end[j].T
        if (
            (_orientation(a, b, c) * _orientation(a, b, d) <= 0)
            & (_orientation(c, d, a) * _orientation(c, d, b) <= 0)
        ).any():
            return True
    return False


def convex_hull(positions: np.ndarray) -> np.ndarray:
    """Return the convex hull vertices, counter-clockwise from the westernmost.

    Uses the monotone chain algorithm and drops collinear points.
    """
    sorted_positions = np.unique(positions, axis=0).tolist()
    vertices = []
    for sweep in (sorted_positions, reversed(sorted_positions)):
        chain = []
        for position in sweep:
            while len(chain) > 1 and _orientation(chain[-2], chain[-1], position) <= 0:
                chain.pop()
            chain.append(position)
        vertices += chain[:-1]
    return np.array(vertices or sorted_positions)


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a simple ring, positive if it is counter-clockwise."""
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)
