"""Geometry expressions: parsing, measures and point position, on hand-computed cases."""

import math

import pytest
from pyspark.sql import functions as F

from mapweave.functions import geometry as G

CASES = {
    "concave": "POLYGON((0 0, 2 0, 2 1, 1 1, 1 2, 0 2, 0 0))",
    "hole": "POLYGON((0 0,4 0,4 4,0 4,0 0),(1 1,2 1,2 2,1 2,1 1))",
    "clockwise": "POLYGON((0 0, 0 2, 2 2, 2 0, 0 0))",
    "collinear": "POLYGON((0 0, 1 0, 2 0, 2 2, 0 2, 0 0))",
    "multi": "MULTIPOLYGON(((0 0,1 0,1 1,0 1,0 0)),((2 2,3 2,3 3,2 3,2 2)))",
    "line": "LINESTRING(0 0, 3 4)",
    "point": "POINT (1.5 2.5)",
    "broken": "POLYGON((0 0, 1 1",
    "bad_number": "POINT(1 x)",
    "empty": "POLYGON EMPTY",
}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(k, v) for k, v in CASES.items()] + [("null", None)], ["k", "w"])
    g = G.from_wkt(F.col("w"))
    rows = df.select("k", g.alias("g")).select(
        "k", F.col("g").isNull().alias("is_null"), G.planar_area(F.col("g")).alias("area"),
        G.centroid(F.col("g")).alias("c"), G.planar_length(F.col("g")).alias("length"),
        G.to_wkt(F.col("g")).alias("wkt"), G.vertex_count(F.col("g")).alias("n"),
        G.point_position(F.lit(1.5), F.lit(1.5), F.col("g")).alias("p15"),
        G.point_position(F.lit(0.0), F.lit(1.0), F.col("g")).alias("p01")).collect()
    return {r["k"]: r for r in rows}


def test_areas(parsed):
    assert parsed["concave"]["area"] == pytest.approx(3.0)
    assert parsed["hole"]["area"] == pytest.approx(15.0)
    assert parsed["clockwise"]["area"] == pytest.approx(4.0)
    assert parsed["collinear"]["area"] == pytest.approx(4.0)
    assert parsed["multi"]["area"] == pytest.approx(2.0)
    assert parsed["line"]["area"] == 0.0


def test_centroids(parsed):
    c = parsed["concave"]["c"]
    assert (c["xmin"], c["ymin"]) == (pytest.approx(5 / 6), pytest.approx(5 / 6))
    c = parsed["collinear"]["c"]
    assert (c["xmin"], c["ymin"]) == (pytest.approx(1.0), pytest.approx(1.0))
    c = parsed["hole"]["c"]
    assert c["xmin"] == pytest.approx((16 * 2 - 1.5) / 15)


def test_point_position(parsed):
    assert parsed["hole"]["p15"] == -1          # inside the hole
    assert parsed["hole"]["p01"] == 0           # on the shell's edge
    assert parsed["concave"]["p15"] == -1       # in the notch of the L
    assert parsed["clockwise"]["p15"] == 1


def test_malformed_and_null(parsed):
    assert parsed["broken"]["is_null"]
    assert parsed["bad_number"]["is_null"]
    assert parsed["null"]["is_null"]
    assert not parsed["empty"]["is_null"] and parsed["empty"]["n"] == 0
    assert parsed["empty"]["wkt"] == "POLYGON EMPTY"


def test_wkt_round_trip(spark, parsed):
    for k in ("concave", "hole", "multi", "line", "point"):
        again = spark.createDataFrame([(parsed[k]["wkt"],)], ["w"]).select(
            G.to_wkt(G.from_wkt(F.col("w"))).alias("w")).first()["w"]
        assert again == parsed[k]["wkt"]
    assert parsed["line"]["length"] == pytest.approx(5.0)


def _ellipsoid_distance(lon1, lat1, lon2, lat2):
    """Vincenty inverse distance on WGS84, metres (reference for the tests)."""
    a, f = G.WGS84_A, G.WGS84_F
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cosU2 * sl, cosU1 * sinU2 - sinU1 * cosU2 * cl)
        if ss == 0:
            return 0.0
        cs = sinU1 * sinU2 + cosU1 * cosU2 * cl
        sigma = math.atan2(ss, cs)
        sa = cosU1 * cosU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sinU1 * sinU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sigma + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm) - B / 6 * c2sm * (-3 + 4 * ss * ss)
                                   * (-3 + 4 * c2sm * c2sm)))
    return b * A * (sigma - ds)


@pytest.mark.parametrize("lat", [12.0, 20.5, 29.9])
def test_point_buffer_within_tolerance(spark, lat):
    row = spark.range(1).select(G.point_buffer(F.lit(80.0), F.lit(lat), 500.0).alias("b")).first()
    ring = row["b"]["parts"][0][0]
    assert len(ring) >= 33
    for v in ring:
        d = _ellipsoid_distance(80.0, lat, v["x"], v["y"])
        assert 495.0 <= d <= 505.0


def test_geodesic_area_of_a_degree_box(spark):
    # A 0.1-degree box near the equator: about 11.1 km x 11.06 km.
    row = spark.createDataFrame([("POLYGON((80 0, 80.1 0, 80.1 0.1, 80 0.1, 80 0))",)], ["w"]).select(
        G.geodesic_area(G.from_wkt(F.col("w"))).alias("a")).first()
    assert row["a"] == pytest.approx(1.2308e8, rel=2e-3)


def _wkt(rings):
    return "POLYGON(" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in r) + ")" for r in rings) + ")"
