"""Geometry as plain nested Spark types, with JVM-side column expressions.

A geometry column is a struct::

    kind  string                                  Point, LineString, Polygon, Multi*
    parts array<array<array<struct<x,y>>>>        part > ring > vertex; ring 0 is the shell
    xmin, ymin, xmax, ymax double                 bounds (NULL when empty)

Every function here builds a Column from built-in expressions and
higher-order functions, so parsing, measures and point-in-polygon tests run
inside the executors' JVM without Python serialisation.  Coordinates are
degrees with x = longitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_T = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING_T = T.ArrayType(POINT_T)
PARTS_T = T.ArrayType(T.ArrayType(RING_T))
GEOMETRY_T = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("parts", PARTS_T),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
WGS84_E = math.sqrt(WGS84_E2)
# Mean Earth radius used by haversine distances.
MEAN_RADIUS_M = 6371008.8


def _q(sin_phi: float) -> float:
    e, e2 = WGS84_E, WGS84_E2
    return (1 - e2) * (sin_phi / (1 - e2 * sin_phi * sin_phi)
                       - (1 / (2 * e)) * math.log((1 - e * sin_phi) / (1 + e * sin_phi)))


_QP = _q(1.0)
# Radius of the sphere with the ellipsoid's surface area (authalic sphere).
AUTHALIC_RADIUS_M = WGS84_A * math.sqrt(_QP / 2.0)

# ---------------------------------------------------------------------------
# WKT validation.  Java's regex engine recurses once per repetition of a
# group, so a grammar regex overflows the stack on long geometries; instead
# the text is checked with a character class, its bracket skeleton is
# collapsed with plain replaces, and every parsed coordinate must be a number.
_WKT_CHARS = r"^[-+0-9eE. ,()]+$"
KIND_NAMES = {
    "POINT": "Point", "LINESTRING": "LineString", "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint", "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
}


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Reusing a Python Column copies its expression tree; binding it through a
    one-element ``transform`` keeps plans small and evaluates it once per row.
    """
    return F.transform(F.array(value), body)[0]


def _vertex(text: Column) -> Column:
    def build(xy: Column) -> Column:
        ok = F.size(xy).isin(2, 3)
        return F.struct(F.when(ok, F.try_element_at(xy, F.lit(1)).try_cast("double")).alias("x"),
                        F.when(ok, F.try_element_at(xy, F.lit(2)).try_cast("double")).alias("y"))
    return let(F.split(F.trim(text), r"\s+"), build)


def _ring(text: Column) -> Column:
    return F.transform(F.split(text, ","), _vertex)


def make_geometry(kind: Column, parts: Column) -> Column:
    """Geometry struct from a kind name and nested parts; bounds are derived."""
    def build(p: Column) -> Column:
        verts = F.flatten(F.flatten(p))
        return let(F.struct(F.array_min(F.transform(verts, lambda v: v["x"])).alias("x0"),
                            F.array_min(F.transform(verts, lambda v: v["y"])).alias("y0"),
                            F.array_max(F.transform(verts, lambda v: v["x"])).alias("x1"),
                            F.array_max(F.transform(verts, lambda v: v["y"])).alias("y1")),
                   lambda b: F.struct(kind.alias("kind"), p.alias("parts"),
                                      b["x0"].alias("xmin"), b["y0"].alias("ymin"),
                                      b["x1"].alias("xmax"), b["y1"].alias("ymax")))
    return let(parts.cast(PARTS_T), build)


def _skeleton_ok(key: str, skel: Column) -> Column:
    """Bracket structure check for one WKT kind (skel holds only the brackets)."""
    once = F.replace(skel, F.lit("()"), F.lit(""))
    twice = F.replace(once, F.lit("()"), F.lit(""))
    if key in ("POINT", "LINESTRING"):
        return skel == "()"
    if key in ("POLYGON", "MULTILINESTRING"):
        return skel.startswith("((") & (once == "()")
    if key == "MULTIPOINT":
        return (skel == "()") | (skel.startswith("((") & (once == "()"))
    return skel.startswith("(((") & (twice == "()")


def _parse_wkt(raw: Column) -> Column:
    upper = F.upper(raw)
    keyword = F.regexp_extract(upper, r"^([A-Z]+)", 1)
    is_empty = upper.rlike(r"^[A-Z]+\s+EMPTY$")

    def with_norm(norm: Column) -> Column:
        n = F.length(norm)
        skel = F.regexp_replace(norm, r"[^()]", "")
        chars_ok = norm.rlike(_WKT_CHARS)

        def sub(k: int) -> Column:
            return norm.substr(F.lit(k + 1), n - 2 * k)

        point_p = F.array(F.array(F.array(_vertex(sub(1)))))
        line_p = F.array(F.array(_ring(sub(1))))
        polygon_p = F.array(F.transform(F.split(sub(2), r"\),\("), _ring))
        multipolygon_p = F.transform(F.split(sub(3), r"\)\),\(\("),
                                     lambda part: F.transform(F.split(part, r"\),\("), _ring))
        multiline_p = F.transform(F.split(sub(2), r"\),\("), lambda r: F.array(_ring(r)))
        multipoint_p = F.transform(F.split(F.regexp_replace(sub(1), r"[()]", ""), ","),
                                   lambda v: F.array(F.array(_vertex(v))))
        kinds = F.when(is_empty & keyword.isin(list(KIND_NAMES)),
                       F.create_map(*[x for k, v in KIND_NAMES.items()
                                      for x in (F.lit(k), F.lit(v))])[keyword])
        parts = F.when(is_empty, F.array().cast(PARTS_T))
        for key, value in (("POINT", point_p), ("LINESTRING", line_p), ("POLYGON", polygon_p),
                           ("MULTIPOINT", multipoint_p), ("MULTILINESTRING", multiline_p),
                           ("MULTIPOLYGON", multipolygon_p)):
            ok = (keyword == key) & chars_ok & _skeleton_ok(key, skel)
            parts = parts.when(ok, value.cast(PARTS_T))
            kinds = kinds.when(ok, F.lit(KIND_NAMES[key]))

        def finish(kp):
            verts = F.flatten(F.flatten(kp["p"]))
            numeric = F.forall(verts, lambda v: v["x"].isNotNull() & v["y"].isNotNull())
            return F.when(kp["k"].isNotNull() & F.coalesce(numeric, F.lit(False)),
                          make_geometry(kp["k"], kp["p"]))
        return let(F.struct(kinds.alias("k"), parts.alias("p")), finish)

    norm = F.regexp_replace(F.regexp_replace(raw, r"^[A-Za-z]+\s*", ""), r"\s*([(),])\s*", "$1")
    return let(norm, with_norm)


def from_wkt(wkt: Column) -> Column:
    """Parse WKT text; NULL for NULL or malformed text (row by row)."""
    return let(F.trim(wkt), _parse_wkt)


def point(x: Column, y: Column) -> Column:
    """Point geometry; NULL if either coordinate is NULL."""
    v = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
    return F.when(x.isNotNull() & y.isNotNull(),
                  F.struct(F.lit("Point").alias("kind"),
                           F.array(F.array(F.array(v))).alias("parts"),
                           x.cast("double").alias("xmin"), y.cast("double").alias("ymin"),
                           x.cast("double").alias("xmax"), y.cast("double").alias("ymax")))


def box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Axis-aligned rectangle polygon, counter-clockwise from the lower-left corner."""
    def v(x, y):
        return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
    ring = F.array(v(xmin, ymin), v(xmax, ymin), v(xmax, ymax), v(xmin, ymax), v(xmin, ymin))
    return F.when(xmin.isNotNull() & ymin.isNotNull() & xmax.isNotNull() & ymax.isNotNull(),
                  make_geometry(F.lit("Polygon"), F.array(F.array(ring))))


def _envelope(g: Column) -> Column:
    """Bounding box of one feature as a polygon (NULL for NULL or empty input)."""
    return box(g["xmin"], g["ymin"], g["xmax"], g["ymax"])


# ---------------------------------------------------------------------------
# Text output

def _num(c: Column) -> Column:
    return c.cast("string")


def _pt_text(p: Column) -> Column:
    return F.concat(_num(p["x"]), F.lit(" "), _num(p["y"]))


def _ring_text(r: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(r, _pt_text), ", "), F.lit(")"))


def _part_text(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, _ring_text), ", "), F.lit(")"))


def _to_wkt(g: Column) -> Column:
    """WKT text of a geometry (NULL stays NULL, empty gives 'KIND EMPTY')."""
    kind = g["kind"]
    parts = g["parts"]
    first_part = parts[0]
    body = (F.when(kind == "Point", F.concat(F.lit("("), _pt_text(first_part[0][0]), F.lit(")")))
            .when(kind == "LineString", _ring_text(first_part[0]))
            .when(kind == "Polygon", _part_text(first_part))
            .when(kind == "MultiPoint", F.concat(F.lit("("), F.array_join(
                F.transform(parts, lambda p: F.concat(F.lit("("), _pt_text(p[0][0]), F.lit(")"))), ", "),
                F.lit(")")))
            .when(kind == "MultiLineString", F.concat(F.lit("("), F.array_join(
                F.transform(parts, lambda p: _ring_text(p[0])), ", "), F.lit(")")))
            .otherwise(F.concat(F.lit("("), F.array_join(F.transform(parts, _part_text), ", "),
                                F.lit(")"))))
    return F.when(g.isNotNull(),
                  F.when(F.size(parts) == 0, F.concat(F.upper(kind), F.lit(" EMPTY")))
                  .otherwise(F.concat(F.upper(kind), body)))


def _xy(p: Column) -> Column:
    return F.array(p["x"], p["y"])


def geojson_struct(g: Column) -> Column:
    """GeoJSON geometry as a struct; ``coordinates`` is pre-rendered JSON."""
    kind = g["kind"]
    parts = g["parts"]

    coords = (F.when(kind == "Point", F.to_json(_xy(parts[0][0][0])))
              .when(kind == "LineString", F.to_json(F.transform(parts[0][0], _xy)))
              .when(kind == "Polygon", F.to_json(F.transform(parts[0], lambda r: F.transform(r, _xy))))
              .when(kind == "MultiPoint", F.to_json(F.transform(parts, lambda p: _xy(p[0][0]))))
              .when(kind == "MultiLineString", F.to_json(
                  F.transform(parts, lambda p: F.transform(p[0], _xy))))
              .otherwise(F.to_json(F.transform(
                  parts, lambda p: F.transform(p, lambda r: F.transform(r, _xy))))))
    return coords


def _to_geojson(g: Column) -> Column:
    """GeoJSON geometry object as text (NULL stays NULL)."""
    coords = F.when(F.size(g["parts"]) == 0, F.lit("[]")).otherwise(geojson_struct(g))
    return F.when(g.isNotNull(), F.concat(F.lit('{"type":"'), g["kind"],
                                          F.lit('","coordinates":'), coords, F.lit("}")))


# ---------------------------------------------------------------------------
# Planar measures (degrees)

def _edges(ring: Column):
    """Index sequence over a ring's edges, wrapping the last vertex to the first."""
    return F.sequence(F.lit(0), F.size(ring) - 1)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of one ring, positive when counter-clockwise."""
    n = F.size(ring)
    acc = F.aggregate(
        _edges(ring), F.lit(0.0),
        lambda a, i: a + ring[i]["x"] * ring[(i + 1) % n]["y"] - ring[(i + 1) % n]["x"] * ring[i]["y"])
    return F.when(n >= 3, acc / 2.0).otherwise(F.lit(0.0))


def _part_area(part: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.size(part) - 1), F.lit(0.0),
        lambda a, k: a + F.when(k == 0, F.abs(ring_signed_area(part[k])))
        .otherwise(-F.abs(ring_signed_area(part[k]))))


def _planar_area(g: Column) -> Column:
    """Area in square degrees: shells add, holes subtract, parts add; 0 below 2-D."""
    is_areal = g["kind"].isin("Polygon", "MultiPolygon")
    total = F.aggregate(g["parts"], F.lit(0.0), lambda a, part: a + _part_area(part))
    return F.when(g.isNotNull(), F.when(is_areal, total).otherwise(F.lit(0.0)))


def _ring_length(ring: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0))), F.lit(0.0),
        lambda a, i: a + F.when(F.size(ring) >= 2, F.hypot(ring[i + 1]["x"] - ring[i]["x"],
                                                           ring[i + 1]["y"] - ring[i]["y"]))
        .otherwise(F.lit(0.0)))


def _planar_length(g: Column) -> Column:
    """Length in degrees of lines (perimeter for polygons, 0 for points)."""
    total = F.aggregate(g["parts"], F.lit(0.0),
                        lambda a, part: a + F.aggregate(part, F.lit(0.0), lambda b, r: b + _ring_length(r)))
    return F.when(g.isNotNull(), F.when(g["kind"].isin("Point", "MultiPoint"), F.lit(0.0))
                  .otherwise(total))


def _ring_moments(ring: Column):
    """(signed area, signed first moment x, signed first moment y) of a ring."""
    n = F.size(ring)

    def term(i):
        a, b = ring[i], ring[(i + 1) % n]
        return a["x"] * b["y"] - b["x"] * a["y"], a, b

    def step(acc, i):
        cross, a, b = term(i)
        return F.struct((acc["a"] + cross).alias("a"),
                        (acc["mx"] + (a["x"] + b["x"]) * cross).alias("mx"),
                        (acc["my"] + (a["y"] + b["y"]) * cross).alias("my"))

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(_edges(ring), zero, step)


def _centroid(g: Column) -> Column:
    """Planar centroid as a point geometry.

    Polygons: area-weighted over shells minus holes, ring direction ignored.
    Lines and points (or zero-area polygons): mean of the vertices.
    """
    def part_step(acc, part):
        def ring_step(acc2, k):
            def add(m):
                # Orient each shell positive and each hole negative.
                sign = F.when(m["a"] >= 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * \
                    F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
                return F.struct((acc2["a"] + sign * m["a"]).alias("a"),
                                (acc2["mx"] + sign * m["mx"]).alias("mx"),
                                (acc2["my"] + sign * m["my"]).alias("my"))
            return let(_ring_moments(part[k]), add)
        return F.aggregate(F.sequence(F.lit(0), F.size(part) - 1), acc, ring_step)

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def finish(tot, verts):
        n = F.size(verts)
        mean_x = F.aggregate(verts, F.lit(0.0), lambda a, p: a + p["x"]) / n
        mean_y = F.aggregate(verts, F.lit(0.0), lambda a, p: a + p["y"]) / n
        areal = g["kind"].isin("Polygon", "MultiPolygon") & (F.abs(tot["a"]) > 0)
        cx = F.when(areal, tot["mx"] / (3.0 * tot["a"])).otherwise(mean_x)
        cy = F.when(areal, tot["my"] / (3.0 * tot["a"])).otherwise(mean_y)
        return F.when(n > 0, let(F.struct(cx.alias("x"), cy.alias("y")),
                                 lambda c: point(c["x"], c["y"])))

    both = F.struct(F.aggregate(g["parts"], zero, part_step).alias("t"),
                    F.flatten(F.flatten(g["parts"])).alias("v"))
    return F.when(g.isNotNull(), let(both, lambda b: finish(b["t"], b["v"])))


# ---------------------------------------------------------------------------
# Geodesic measures

def _authalic_lat(lat_deg: Column) -> Column:
    s = F.sin(F.radians(lat_deg))
    e, e2 = WGS84_E, WGS84_E2
    q = (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))
    return F.asin(F.least(F.greatest(q / _QP, F.lit(-1.0)), F.lit(1.0)))


def _ring_excess(ring: Column) -> Column:
    """Signed spherical excess of a ring on the authalic sphere (great-circle edges)."""
    n = F.size(ring)
    b = F.transform(ring, lambda p: F.struct(F.radians(p["x"]).alias("l"),
                                             F.tan(_authalic_lat(p["y"]) / 2).alias("t")))

    def total(bv):
        def step(acc, i):
            p, q = bv[i], bv[(i + 1) % n]
            dl = q["l"] - p["l"]
            return acc + 2 * F.atan2(F.tan(dl / 2) * (p["t"] + q["t"]), 1 + p["t"] * q["t"])
        return F.aggregate(_edges(ring), F.lit(0.0), step)
    return F.when(n >= 3, let(b, total)).otherwise(F.lit(0.0))


def _geodesic_area(g: Column) -> Column:
    """Area in m² on the WGS84 ellipsoid (authalic sphere, great-circle edges)."""
    def part_area(part):
        return F.aggregate(
            F.sequence(F.lit(0), F.size(part) - 1), F.lit(0.0),
            lambda a, k: a + F.when(k == 0, F.abs(_ring_excess(part[k])))
            .otherwise(-F.abs(_ring_excess(part[k]))))
    total = F.aggregate(g["parts"], F.lit(0.0), lambda a, part: a + part_area(part))
    areal = g["kind"].isin("Polygon", "MultiPolygon")
    return F.when(g.isNotNull(), F.when(areal, total * AUTHALIC_RADIUS_M ** 2).otherwise(F.lit(0.0)))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius: float = MEAN_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere of ``radius``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def point_buffer(x: Column, y: Column, metres: float, segments: int = 64) -> Column:
    """Polygon approximating all points within ``metres`` of (x, y) on WGS84.

    Vertices are placed with the ellipsoid's meridional and prime-vertical
    radii of curvature at the centre latitude, exact to second order in
    distance / radius, which is far inside a 1 % tolerance for city scales.
    """
    phi = F.radians(y)
    s2 = F.pow(F.sin(phi), 2)
    w = F.sqrt(1 - WGS84_E2 * s2)
    m_rad = WGS84_A * (1 - WGS84_E2) / (w * w * w)
    n_rad = WGS84_A / w
    angles = F.sequence(F.lit(0), F.lit(segments))
    ring = F.transform(angles, lambda k: F.struct(
        (x + F.degrees(metres * F.sin(2 * math.pi * (k % segments) / segments) / (n_rad * F.cos(phi)))).alias("x"),
        (y + F.degrees(metres * F.cos(2 * math.pi * (k % segments) / segments) / m_rad)).alias("y")))
    # Counter-clockwise order: reverse the clockwise (north, east, ...) sweep.
    return F.when(x.isNotNull() & y.isNotNull(),
                  make_geometry(F.lit("Polygon"), F.array(F.array(F.reverse(ring)))))


# ---------------------------------------------------------------------------
# Point in polygon

EPS = 1e-12


def _on_segment(px: Column, py: Column, a: Column, b: Column) -> Column:
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    scale = F.greatest(F.abs(b["x"] - a["x"]), F.abs(b["y"] - a["y"]), F.lit(1e-300))
    return ((F.abs(cross) <= EPS * scale)
            & (px >= F.least(a["x"], b["x"]) - EPS) & (px <= F.greatest(a["x"], b["x"]) + EPS)
            & (py >= F.least(a["y"], b["y"]) - EPS) & (py <= F.greatest(a["y"], b["y"]) + EPS))


def _ring_position(px: Column, py: Column, ring: Column) -> Column:
    """1 strictly inside, 0 on the boundary, -1 outside (crossing-number test)."""
    n = F.size(ring)

    def step(acc, i):
        a, b = ring[i], ring[(i + 1) % n]
        crosses = ((a["y"] > py) != (b["y"] > py)) & \
            (px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"])
        return F.struct((acc["c"] + F.when(crosses, 1).otherwise(0)).alias("c"),
                        (acc["on"] | _on_segment(px, py, a, b)).alias("on"))

    res = F.aggregate(_edges(ring), F.struct(F.lit(0).alias("c"), F.lit(False).alias("on")), step)
    return let(res, lambda r: F.when(r["on"], F.lit(0)).when(r["c"] % 2 == 1, F.lit(1))
               .otherwise(F.lit(-1)))


def point_position(px: Column, py: Column, g: Column) -> Column:
    """Position of a point against a polygonal geometry: 1 interior, 0 boundary, -1 exterior."""
    def part_pos(part):
        def decide(sh):
            shell, holes = sh["s"], sh["h"]
            in_hole = F.exists(holes, lambda h: h == 1)
            on_hole = F.exists(holes, lambda h: h == 0)
            return (F.when(shell == -1, F.lit(-1)).when(in_hole, F.lit(-1))
                    .when((shell == 0) | on_hole, F.lit(0)).otherwise(F.lit(1)))
        holes = F.transform(F.slice(part, 2, F.size(part)), lambda r: _ring_position(px, py, r))
        return let(F.struct(_ring_position(px, py, part[0]).alias("s"), holes.alias("h")), decide)
    def classify(positions):
        return (F.when(F.exists(positions, lambda p: p == 1), F.lit(1))
                .when(F.exists(positions, lambda p: p == 0), F.lit(0)).otherwise(F.lit(-1)))
    return let(F.transform(g["parts"], part_pos), classify)


def _covers_point(g: Column, px: Column, py: Column) -> Column:
    """Closed polygon (edges included, holes excluded) contains the point."""
    inside_box = (px >= g["xmin"]) & (px <= g["xmax"]) & (py >= g["ymin"]) & (py <= g["ymax"])
    return F.coalesce(inside_box & (point_position(px, py, g) >= 0), F.lit(False))


def _interior_contains_point(g: Column, px: Column, py: Column) -> Column:
    """Point lies in the polygon's interior (not on an edge)."""
    inside_box = (px >= g["xmin"]) & (px <= g["xmax"]) & (py >= g["ymin"]) & (py <= g["ymax"])
    return F.coalesce(inside_box & (point_position(px, py, g) == 1), F.lit(False))


def vertex_count(g: Column) -> Column:
    return F.coalesce(F.size(F.flatten(F.flatten(g["parts"]))), F.lit(0))


# Public entry points bind their geometry argument once (see ``let``).
def to_wkt(g: Column) -> Column:
    """WKT text of a geometry (NULL stays NULL, empty gives 'KIND EMPTY')."""
    return let(g, _to_wkt)


def to_geojson(g: Column) -> Column:
    """GeoJSON geometry object as text (NULL stays NULL)."""
    return let(g, _to_geojson)


def planar_area(g: Column) -> Column:
    """Area in square degrees: shells add, holes subtract, parts add; 0 below 2-D."""
    return let(g, _planar_area)


def planar_length(g: Column) -> Column:
    """Length in degrees of lines (perimeter for polygons, 0 for points)."""
    return let(g, _planar_length)


def centroid(g: Column) -> Column:
    """Planar centroid point: area-weighted for polygons, vertex mean otherwise."""
    return let(g, _centroid)


def geodesic_area(g: Column) -> Column:
    """Area in m² on the WGS84 ellipsoid (authalic sphere, great-circle edges)."""
    return let(g, _geodesic_area)


def envelope(g: Column) -> Column:
    """Bounding box of one feature as a polygon (NULL for NULL or empty input)."""
    return let(g, _envelope)


def covers_point(g: Column, px: Column, py: Column) -> Column:
    """Closed polygon (edges included, holes excluded) contains the point."""
    return let(F.struct(g.alias("g"), px.alias("x"), py.alias("y")),
               lambda b: _covers_point(b["g"], b["x"], b["y"]))


def interior_contains_point(g: Column, px: Column, py: Column) -> Column:
    """Point lies in the polygon's interior (not on an edge)."""
    return let(F.struct(g.alias("g"), px.alias("x"), py.alias("y")),
               lambda b: _interior_contains_point(b["g"], b["x"], b["y"]))


# ---------------------------------------------------------------------------
# Edge-based predicates

def edges(g: Column) -> Column:
    """All edges (a, b) of all rings and lines of a geometry."""
    def ring_edges(r):
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(r) - 2, F.lit(0))),
                           lambda i: F.struct(r[i].alias("a"), r[i + 1].alias("b")))
    return F.flatten(F.transform(g["parts"], lambda part: F.flatten(
        F.transform(F.filter(part, lambda r: F.size(r) >= 2), ring_edges))))


def _orient(a: Column, b: Column, c: Column) -> Column:
    v = (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"])
    return F.signum(v)


def _within_box(p: Column, q: Column, r: Column) -> Column:
    return ((r["x"] >= F.least(p["x"], q["x"])) & (r["x"] <= F.greatest(p["x"], q["x"]))
            & (r["y"] >= F.least(p["y"], q["y"])) & (r["y"] <= F.greatest(p["y"], q["y"])))


def segments_meet(e: Column, f: Column) -> Column:
    """Closed segments share at least one point."""
    a, b, c, d = e["a"], e["b"], f["a"], f["b"]

    def decide(o):
        proper = (o["o1"] * o["o2"] < 0) & (o["o3"] * o["o4"] < 0)
        touch = (((o["o1"] == 0) & _within_box(a, b, c)) | ((o["o2"] == 0) & _within_box(a, b, d))
                 | ((o["o3"] == 0) & _within_box(c, d, a)) | ((o["o4"] == 0) & _within_box(c, d, b)))
        return proper | touch
    return let(F.struct(_orient(a, b, c).alias("o1"), _orient(a, b, d).alias("o2"),
                        _orient(c, d, a).alias("o3"), _orient(c, d, b).alias("o4")), decide)


def _boxes_meet(a: Column, b: Column) -> Column:
    return ((a["xmin"] <= b["xmax"]) & (b["xmin"] <= a["xmax"])
            & (a["ymin"] <= b["ymax"]) & (b["ymin"] <= a["ymax"]))


def _vertices(g: Column) -> Column:
    return F.flatten(F.flatten(g["parts"]))


def _intersects(a: Column, b: Column) -> Column:
    areal_a = a["kind"].isin("Polygon", "MultiPolygon")
    areal_b = b["kind"].isin("Polygon", "MultiPolygon")
    a_in_b = areal_b & F.exists(_vertices(a), lambda p: point_position(p["x"], p["y"], b) >= 0)
    b_in_a = areal_a & F.exists(_vertices(b), lambda p: point_position(p["x"], p["y"], a) >= 0)
    same_point = F.exists(_vertices(a), lambda p: F.exists(
        _vertices(b), lambda q: (p["x"] == q["x"]) & (p["y"] == q["y"])))
    crossing = F.exists(edges(a), lambda e: F.exists(edges(b), lambda f: segments_meet(e, f)))
    return F.coalesce(_boxes_meet(a, b) & (a_in_b | b_in_a | crossing | same_point), F.lit(False))


def intersects(a: Column, b: Column) -> Column:
    """Planar intersects (closed sets: boundary contact counts) of two geometries."""
    return let(F.struct(a.alias("a"), b.alias("b")), lambda t: _intersects(t["a"], t["b"]))


def buffered_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column, r: float,
                 segments_per_quarter: int = 16) -> Column:
    """Planar buffer of a rectangle by ``r``: the box grown by r with rounded corners."""
    corners = [(xmax, ymin, -90), (xmax, ymax, 0), (xmin, ymax, 90), (xmin, ymin, 180)]
    pts = []
    for cx, cy, start in corners:
        for k in range(segments_per_quarter + 1):
            a = math.radians(start + 90.0 * k / segments_per_quarter)
            pts.append(F.struct((cx + r * math.cos(a)).alias("x"), (cy + r * math.sin(a)).alias("y")))
    ring = F.array(*(pts + [pts[0]]))
    return F.when(xmin.isNotNull(), make_geometry(F.lit("Polygon"), F.array(F.array(ring))))
