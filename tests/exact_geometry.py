"""Brute-force 2D geometry with exact arithmetic, used as a reference for the optimised versions."""

from fractions import Fraction
from itertools import combinations, pairwise


def edges(ring):
    return list(pairwise([*ring, ring[0]]))


def cross(origin, a, b):
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def on_segment(point, a, b):
    return cross(a, b, point) == 0 and min(a, b) <= point <= max(a, b)


def properly_cross(a, b, c, d):
    return cross(a, b, c) * cross(a, b, d) < 0 and cross(c, d, a) * cross(c, d, b) < 0


def classify_ring(ring):
    if len(ring) < 3 or not any(cross(*vertices) for vertices in combinations(ring, 3)):
        return "degenerate"
    for (i, (a, b)), (j, (c, d)) in combinations(enumerate(edges(ring)), 2):
        shared_endpoints = {
            point
            for point in (a, b, c, d)
            if on_segment(point, a, b) and on_segment(point, c, d)
        }
        max_shared = int(j - i in (1, len(ring) - 1))
        if properly_cross(a, b, c, d) or len(shared_endpoints) > max_shared:
            return "crossed"
    return "simple"


def hull_vertices(points):
    """Return the convex hull vertices: points not in any triangle or segment of the other points."""
    distinct = set(points)
    return {
        point
        for point in distinct
        if not any(
            on_segment(point, *pair) for pair in combinations(distinct - {point}, 2)
        )
        and not any(
            contains(list(triangle), point)
            for triangle in combinations(distinct - {point}, 3)
        )
    }


def _scanline_intersections(ring, y):
    return sorted(
        a[0] + Fraction((b[0] - a[0]) * (y - a[1])) / (b[1] - a[1])
        for a, b in edges(ring)
        if (a[1] > y) != (b[1] > y)
    )


def contains(ring, point):
    if any(on_segment(point, *edge) for edge in edges(ring)):
        return False
    return sum(x > point[0] for x in _scanline_intersections(ring, point[1])) % 2 == 1


def rings_overlap(ring_a, ring_b):
    if any(
        properly_cross(*edge_a, *edge_b)
        for edge_a in edges(ring_a)
        for edge_b in edges(ring_b)
    ):
        return True
    for low, high in pairwise(sorted({y for _, y in [*ring_a, *ring_b]})):
        y = Fraction(low + high, 2)
        intervals = pairwise(
            sorted(
                {
                    *_scanline_intersections(ring_a, y),
                    *_scanline_intersections(ring_b, y),
                }
            )
        )
        midpoints = [((left + right) / 2, y) for left, right in intervals]
        if any(
            contains(ring_a, midpoint) and contains(ring_b, midpoint)
            for midpoint in midpoints
        ):
            return True
    return False
