"""The grid-cell spatial join against an exact brute-force containment test.

Coordinates are multiples of 1/64 so that every point, vertex and edge
midpoint is exact in binary floating point, and the exact containment test uses
rational arithmetic.
"""

import math
import random
from fractions import Fraction

import pytest

from builders import features, states
from skylane.operators import labelling, regions
from skylane.operators.spatial import build_cell_index

Q = 64


def q(v: float) -> float:
    return round(v * Q) / Q


def star(rng, cx, cy, r, n):
    pts = []
    for k in range(n):
        ang = 2 * math.pi * k / n
        rr = r * rng.uniform(0.4, 1.0)
        pts.append([q(cx + rr * math.cos(ang)), q(cy + rr * math.sin(ang))])
    pts.append(pts[0])
    return pts


def inside_exact(polys, x, y):
    x, y = Fraction(x), Fraction(y)
    crossings = 0
    for poly in polys:
        for ring in poly:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
                x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
                c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return False
                if (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
                    crossings += 1
    return crossings % 2 == 1


@pytest.fixture(scope="module")
def scene(spark):
    rng = random.Random(7)
    shapes = []
    for k in range(6):
        cx, cy = rng.uniform(-100, -90), rng.uniform(30, 40)
        shell = star(rng, cx, cy, rng.uniform(1, 4), rng.randint(5, 40))
        rings = [shell]
        if k % 3 == 0:
            rings.append(star(rng, cx, cy, 0.3, 6))
        shapes.append([rings])
    shapes.append([[star(rng, -95, 35, 2, 12)], [star(rng, -91, 38, 1, 9)]])
    feats = features(
        spark,
        [(i, {"IDENT": f"R{i}", "NAME": f"region {i}", "OBJECTID": str(i)}, "MultiPolygon", s) for i, s in enumerate(shapes)],
    )
    pts = []
    for _ in range(1500):
        pts.append((q(rng.uniform(-105, -85)), q(rng.uniform(25, 45))))
    for s in shapes:
        for poly in s:
            for ring in poly:
                for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                    pts.append((x1, y1))
                    pts.append(((x1 + x2) / 2, (y1 + y2) / 2))
    rows = [dict(icao24=f"{i:06x}", last_contact=i, longitude=x, latitude=y) for i, (x, y) in enumerate(pts)]
    rows.append(dict(icao24="nullpt", last_contact=0))
    rows.append(dict(icao24="nanpt", last_contact=0, longitude=float("nan"), latitude=35.0))
    expected = set()
    for r in rows[: len(pts)]:
        for i, s in enumerate(shapes):
            if inside_exact(s, r["longitude"], r["latitude"]):
                expected.add((r["icao24"], r["last_contact"], i))
    return feats, states(spark, rows), expected


@pytest.mark.parametrize("cell,broadcast", [(0.25, True), (1.0, True), (0.0625, True), (0.5, False)])
def test_matches_exact_containment(scene, cell, broadcast):
    feats, pts, expected = scene
    index = build_cell_index(regions.all_feature_regions(feats), ["feature_index", "IDENT"], cell=cell)
    index.broadcast = broadcast
    got = {(r.icao24, r.last_contact, r.feature_index) for r in labelling.label_all_features(pts, index).collect()}
    assert got == expected


def test_every_report_labelled_once_without_overlap(spark, scene):
    feats, pts, expected = scene
    prepared = regions.prepare_regions(feats, [f"R{i}" for i in range(7)], {})
    labelled = labelling.enrich(pts, labelling.region_index(prepared))
    assert labelled.select("icao24", "last_contact").distinct().count() == pts.count()
    n_inside = len(expected)
    assert labelled.filter("IDENT <> 'Outside National Airspace'").count() == n_inside
