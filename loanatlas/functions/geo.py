"""Geospatial expressions for points, distances and WKT. Coordinates are WGS 84 degrees."""

import math
from typing import NamedTuple

SRID = 4326
EARTH_RADIUS_M = 6_371_000.0
SPHERE_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# Approximate factor that the map uses to convert planar degrees to metres.
MAP_METRES_PER_DEGREE = 111_000.0

# The country's bounding box (bounds are inclusive).
SOUTH, NORTH = 13.7, 17.8
WEST, EAST = -92.3, -88.2

# Cleaned coordinates have five decimals, so they lie on a lattice with steps of about a metre.
POSITION_DECIMALS = 5
STEPS_PER_DEGREE = 10**POSITION_DECIMALS

# Maximum floating-point error in the difference of two decimal coordinates stored as doubles.
COORDINATE_TOLERANCE = 2.0**-44

CIRCLE_VERTICES = 64


class Point(NamedTuple):
    """SQL expressions for a point's longitude and latitude."""

    lon: str
    lat: str


# Coordinate columns of the client and branch tables.
ROW_POSITION = Point("longitud", "latitud")


def _in_bounding_box(point: Point) -> str:
    return f"({point.lat} BETWEEN {SOUTH}D AND {NORTH}D AND {point.lon} BETWEEN {WEST}D AND {EAST}D)"


def in_country(point: Point) -> str:
    """Check whether the point is in the country's bounding box; false if a coordinate is null."""
    return f"coalesce({_in_bounding_box(point)}, false)"


def outside_country(point: Point) -> str:
    """Check whether either coordinate is non-null and out of range, regardless of the other."""
    return f"(NOT {_in_bounding_box(point)})"


def points_equal(a: Point, b: Point) -> str:
    """Check whether two points are exactly equal."""
    return f"({a.lon} = {b.lon} AND {a.lat} = {b.lat})"


def to_lattice_steps(degrees: str) -> str:
    """Convert a cleaned coordinate to an exact integer number of lattice steps."""
    return f"bigint(rint({degrees} * {STEPS_PER_DEGREE}))"


def centroid(point: Point) -> dict[str, str]:
    """Build centroid aggregates for cleaned points. Integer sums make them order-independent."""
    return {
        name: f"sum({to_lattice_steps(degrees)}) / count({degrees}) / {STEPS_PER_DEGREE}"
        for name, degrees in (("centroid_lat", point.lat), ("centroid_lon", point.lon))
    }


def haversine_m(a: Point, b: Point) -> str:
    """Compute the great-circle distance in metres."""
    return f"""({2 * EARTH_RADIUS_M}D * asin(sqrt(
        pow(sin(radians({b.lat} - {a.lat}) / 2), 2)
        + cos(radians({a.lat})) * cos(radians({b.lat}))
        * pow(sin(radians({b.lon} - {a.lon}) / 2), 2)
    )))"""


def planar_degrees(a: Point, b: Point) -> str:
    """Compute the Euclidean distance in the longitude/latitude plane."""
    return f"sqrt(pow({b.lon} - {a.lon}, 2) + pow({b.lat} - {a.lat}, 2))"


def _offset(origin: Point, point: Point) -> tuple[str, str]:
    return f"({point.lon} - {origin.lon})", f"({point.lat} - {origin.lat})"


def dot_product(origin: Point, a: Point, b: Point) -> str:
    """Compute the dot product of the vectors from ``origin`` to ``a`` and to ``b``."""
    (ux, uy), (vx, vy) = _offset(origin, a), _offset(origin, b)
    return f"({ux} * {vx} + {uy} * {vy})"


def degrees_to_segment(point: Point, start: Point, end: Point) -> str:
    """Compute the planar distance from a point to a segment, which may have zero length."""
    fraction = f"least(greatest(try_divide({dot_product(start, end, point)}, {dot_product(start, end, end)}), 0), 1)"
    ux, uy = _offset(start, end)
    projection = Point(f"{fraction} * {ux}", f"{fraction} * {uy}")
    return planar_degrees(Point(*_offset(start, point)), projection)


def orientation(start: Point, end: Point, point: Point) -> str:
    """Return 1 if the point is left of the line from start to end, -1 if right, 0 if collinear.

    Storing decimal coordinates as doubles can move a collinear point nanometres off a diagonal
    line. The cross product is rounded to multiples of its error bound so the result is still 0.
    """
    (ux, uy), (vx, vy) = _offset(start, end), _offset(start, point)
    error_bound = (
        f"(abs({ux}) + abs({uy}) + abs({vx}) + abs({vy})) * {2 * COORDINATE_TOLERANCE}D"
    )
    return f"int(signum(rint(({ux} * {vy} - {uy} * {vx}) / ({error_bound}))))"


def point_wkt(point: Point) -> str:
    """Format a point as WKT."""
    return f"concat('POINT (', string({point.lon}), ' ', string({point.lat}), ')')"


def polygon_wkt(ring: str) -> str:
    """Format an array of ``lon``/``lat`` vertex structs as a WKT polygon, closing the ring."""
    closed_ring = f"array_append({ring}, {ring}[0])"
    pairs = f"transform({closed_ring}, c -> string(c.lon) || ' ' || string(c.lat))"
    return f"concat('POLYGON ((', array_join({pairs}, ', '), '))')"


def circle_ring(centre: Point, radius_degrees: float) -> str:
    """Generate a circle's vertices, clockwise from due east and rounded to twelve decimals."""
    angle = f"corner * {2 * math.pi / CIRCLE_VERTICES}D"
    return f"""transform(sequence(0, {CIRCLE_VERTICES - 1}), corner -> named_struct(
        'lon', rint(({centre.lon} + {radius_degrees}D * cos({angle})) * 1e12) / 1e12,
        'lat', rint(({centre.lat} - {radius_degrees}D * sin({angle})) * 1e12) / 1e12
    ))"""
