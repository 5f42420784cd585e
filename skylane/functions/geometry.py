"""Planar geometry as Spark column expressions.

Geometries are nested arrays ``polygons -> rings -> vertices`` of
``struct<x: double, y: double>`` in lon/lat degrees; ring 0 of each polygon
is its shell and any further rings are holes. Everything here is built from
built-in higher-order functions, so it runs inside the JVM on executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylane.schema import POLYGONS_TYPE

# Albers equal-area conic on the GRS80 ellipsoid, as used for continental areas:
# semi-major axis, inverse flattening, standard parallels, latitude and
# longitude of origin (degrees); no false easting or northing.
ALBERS_A = 6378137.0
ALBERS_INV_F = 298.257222101
ALBERS_PARALLELS = (29.5, 45.5)
ALBERS_ORIGIN = (23.0, -96.0)


def _albers_constants(
    a: float = ALBERS_A,
    inv_f: float = ALBERS_INV_F,
    parallels: tuple[float, float] = ALBERS_PARALLELS,
    origin: tuple[float, float] = ALBERS_ORIGIN,
) -> dict[str, float]:
    """Cone constants of the ellipsoidal Albers projection (Snyder 1987, ch. 14)."""
    f = 1.0 / inv_f
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi_deg: float) -> float:
        s = math.sin(math.radians(phi_deg))
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def m(phi_deg: float) -> float:
        s = math.sin(math.radians(phi_deg))
        return math.cos(math.radians(phi_deg)) / math.sqrt(1 - e2 * s * s)

    p1, p2 = parallels
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho0 = a * math.sqrt(c - n * q(origin[0])) / n
    return {"a": a, "e2": e2, "e": e, "n": n, "c": c, "rho0": rho0, "lon0": origin[1]}


ALBERS = _albers_constants()


def albers_xy(lon: Column, lat: Column, k: dict[str, float] = ALBERS) -> Column:
    """Project lon/lat degrees to Albers metres: ``struct<x, y>``."""
    s = F.sin(F.radians(lat))
    q = (1 - k["e2"]) * (
        s / (1 - k["e2"] * s * s) - F.log((1 - k["e"] * s) / (1 + k["e"] * s)) / (2 * k["e"])
    )
    rho = k["a"] * F.sqrt(k["c"] - k["n"] * q) / k["n"]
    theta = k["n"] * F.radians(lon - F.lit(k["lon0"]))
    return F.struct((rho * F.sin(theta)).alias("x"), (k["rho0"] - rho * F.cos(theta)).alias("y"))


def project_polygons(polys: Column) -> Column:
    """Apply :func:`albers_xy` to every vertex of a geometry."""
    return F.transform(
        polys,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda v: albers_xy(v["x"], v["y"]))
        ),
    )


def parse_coordinates(geometry_type: Column, coordinates: Column) -> Column:
    """GeoJSON ``Polygon``/``MultiPolygon`` coordinate text to nested vertex arrays."""
    def to_xy(ring: Column) -> Column:
        return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))

    as_polygon = F.from_json(coordinates, "array<array<array<double>>>")
    as_multi = F.from_json(coordinates, "array<array<array<array<double>>>>")
    return (
        F.when(geometry_type == "Polygon", F.array(F.transform(as_polygon, to_xy)))
        .when(
            geometry_type == "MultiPolygon",
            F.transform(as_multi, lambda poly: F.transform(poly, to_xy)),
        )
        .otherwise(F.lit(None).cast(POLYGONS_TYPE))
    )


def _ring_sum(ring: Column, term) -> Column:
    """Sum ``term(v_i, v_{i+1})`` over the edges of a ring, wrapping around at the end.

    Rings written closed get one zero-length closing edge, which adds nothing.
    """
    n = F.size(ring)
    total = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, i: acc + term(ring[i], ring[F.pmod(i + 1, n)]),
    )
    return F.when(n >= 2, total).otherwise(F.lit(0.0))


def _cross(a: Column, b: Column) -> Column:
    return a["x"] * b["y"] - b["x"] * a["y"]


def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a ring, shifted to its first vertex for precision."""
    o = ring[0]
    return _ring_sum(
        ring,
        lambda a, b: (a["x"] - o["x"]) * (b["y"] - o["y"]) - (b["x"] - o["x"]) * (a["y"] - o["y"]),
    )


def polygons_area(polys: Column) -> Column:
    """Planar area: shells added, holes subtracted, whatever the ring direction."""
    per_polygon = F.transform(
        polys,
        lambda poly: F.aggregate(
            F.transform(
                poly,
                lambda ring, j: F.when(j == 0, F.abs(ring_signed_area2(ring))).otherwise(
                    -F.abs(ring_signed_area2(ring))
                ),
            ),
            F.lit(0.0),
            lambda acc, a: acc + a,
        )
        / 2.0,
    )
    return F.aggregate(per_polygon, F.lit(0.0), lambda acc, a: acc + a)


def area_km2(polys: Column) -> Column:
    """Equal-area size in square kilometres: Albers-projected vertices, straight edges."""
    return polygons_area(project_polygons(polys)) / 1e6


def centroid(polys: Column) -> Column:
    """Area-weighted centroid in the plane of the coordinates: ``struct<x, y>``.

    Each ring contributes its own centroid weighted by its absolute area, positive
    for shells and negative for holes; parts of a MultiPolygon combine by area.
    """

    def ring_terms(ring: Column, j: Column) -> Column:
        s = _ring_sum(ring, _cross)
        mx = _ring_sum(ring, lambda a, b: (a["x"] + b["x"]) * _cross(a, b))
        my = _ring_sum(ring, lambda a, b: (a["y"] + b["y"]) * _cross(a, b))
        sign = F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct(
            (sign * F.abs(s) / 2.0).alias("w"),
            (sign * F.signum(s) * mx / 6.0).alias("wx"),
            (sign * F.signum(s) * my / 6.0).alias("wy"),
        )

    terms = F.flatten(F.transform(polys, lambda poly: F.transform(poly, ring_terms)))
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy"))
    tot = F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["w"] + t["w"]).alias("w"),
            (acc["wx"] + t["wx"]).alias("wx"),
            (acc["wy"] + t["wy"]).alias("wy"),
        ),
    )
    return F.struct(
        F.try_divide(tot["wx"], tot["w"]).alias("x"), F.try_divide(tot["wy"], tot["w"]).alias("y")
    )


def polygon_edges(polys: Column) -> Column:
    """All edges of a geometry as ``array<struct<x1, y1, x2, y2>>`` (closing edge included)."""

    def ring_edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.when(
            n >= 1,
            F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.struct(
                    ring[i]["x"].alias("x1"),
                    ring[i]["y"].alias("y1"),
                    ring[F.pmod(i + 1, n)]["x"].alias("x2"),
                    ring[F.pmod(i + 1, n)]["y"].alias("y2"),
                ),
            ),
        ).otherwise(F.array())

    return F.flatten(F.flatten(F.transform(polys, lambda poly: F.transform(poly, ring_edges))))


def _edge_cross(e: Column, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def crosses_ray(e: Column, x: Column, y: Column) -> Column:
    """Does the ray from (x, y) towards +x cross edge ``e``? Half-open in y at vertices."""
    straddles = (e["y1"] > y) != (e["y2"] > y)
    return straddles & ((_edge_cross(e, x, y) > 0) == (e["y2"] > e["y1"]))


def touches(e: Column, x: Column, y: Column) -> Column:
    """Is (x, y) on the closed segment ``e``?"""
    return (
        (_edge_cross(e, x, y) == 0)
        & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
    )


def strictly_inside(edges: Column, x: Column, y: Column, beyond: Column) -> Column:
    """Even-odd containment of (x, y); points on an edge are not inside.

    ``edges`` must hold every edge of the geometry that could pass through the point.
    ``beyond`` is the number of other edges that a ray from the point towards +x crosses
    (or any number that is odd when that is).
    """
    on_boundary = F.exists(edges, lambda e: touches(e, x, y))
    crossings = F.size(F.filter(edges, lambda e: crosses_ray(e, x, y))) + beyond
    return (F.pmod(crossings, F.lit(2)) == 1) & ~on_boundary


EARTH_RADIUS_M = 6371008.8  # mean radius of the sphere that distances are measured on


def has_position(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """True where both coordinates are numbers: neither null nor NaN."""
    return F.isnotnull(lon) & F.isnotnull(lat) & ~F.isnan(lon) & ~F.isnan(lat)


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two lon/lat points along the sphere (haversine)."""
    across = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2) * F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    h = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + across
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(h), F.sqrt(F.abs(1 - h)))


def travel(lon: Column, lat: Column, bearing: Column, metres: Column) -> tuple[Column, Column]:
    """Longitude (-180 to 180) and latitude reached from a point along the great circle that starts at ``bearing``."""
    phi, theta, delta = F.radians(lat), F.radians(bearing), metres / EARTH_RADIUS_M
    sine = F.sin(phi) * F.cos(delta) + F.cos(phi) * F.sin(delta) * F.cos(theta)
    turned = F.atan2(F.sin(theta) * F.sin(delta) * F.cos(phi), F.cos(delta) - F.sin(phi) * sine)
    end = lon + F.degrees(turned)
    return F.when(end > 180, end - 360).when(end < -180, end + 360).otherwise(end), F.degrees(F.atan2(sine, F.sqrt(F.abs(1 - sine * sine))))
