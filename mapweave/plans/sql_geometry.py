"""Geometry functions for the SQL node, registered as Spark SQL functions.

Each ST_* function is a temporary SQL function whose body is a Spark SQL
expression over the geometry struct (the same layout as
:mod:`mapweave.functions.geometry`), so it runs in the JVM like any
built-in.  Those that cut, unite or grow polygons call an Arrow-batched
Python function.  Functions work per row; a spatial predicate alone in a
join condition would be a nested loop, so queries join layers on grid
cells first.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapweave.operators import overlay
from mapweave.plans.regions import wkb
from mapweave.plans.sql import sql_layers
from mapweave.sources.tables import read_table

GEOMETRY_SQL_TYPE = ("STRUCT<kind: STRING, parts: ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>, "
                     "xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE>")
PARTS_SQL_TYPE = "ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"

_G = GEOMETRY_SQL_TYPE
_P = PARTS_SQL_TYPE
_V = "named_struct('x', CAST({x} AS DOUBLE), 'y', CAST({y} AS DOUBLE))"
_VERTEX_FROM_TEXT = ("named_struct('x', try_cast(split(trim(v), ' +')[0] AS DOUBLE), "
                     "'y', try_cast(split(trim(v), ' +')[1] AS DOUBLE))")
_RING_FROM_TEXT = f"transform(split(r, ','), v -> {_VERTEX_FROM_TEXT})"
_COORD = "array(v.x, v.y)"

FUNCTIONS = {
    "mw_geometry": (f"kind STRING, parts {_P}", _G, """
CASE WHEN kind IS NULL OR parts IS NULL
       OR exists(flatten(flatten(parts)), v -> v.x IS NULL OR v.y IS NULL) THEN NULL
     ELSE named_struct('kind', kind, 'parts', parts,
       'xmin', array_min(transform(flatten(flatten(parts)), v -> v.x)),
       'ymin', array_min(transform(flatten(flatten(parts)), v -> v.y)),
       'xmax', array_max(transform(flatten(flatten(parts)), v -> v.x)),
       'ymax', array_max(transform(flatten(flatten(parts)), v -> v.y))) END"""),
    "ST_MakePoint": ("x DOUBLE, y DOUBLE", _G,
                     "CASE WHEN x IS NULL OR y IS NULL THEN NULL ELSE mw_geometry('Point', array(array(array("
                     + _V.format(x="x", y="y") + ")))) END"),
    "ST_MakeLine": (f"points ARRAY<{_G}>", _G,
                    "CASE WHEN points IS NULL OR exists(points, p -> p IS NULL) THEN NULL "
                    "ELSE mw_geometry('LineString', array(array(transform(points, p -> p.parts[0][0][0])))) END"),
    "ST_MakePolygon": (f"line {_G}", _G, "mw_geometry('Polygon', array(line.parts[0]))"),
    "ST_X": (f"g {_G}", "DOUBLE", "g.parts[0][0][0].x"),
    "ST_Y": (f"g {_G}", "DOUBLE", "g.parts[0][0][0].y"),
    "ST_Area": (f"g {_G}", "DOUBLE", """
CASE WHEN g IS NULL THEN NULL WHEN g.kind NOT IN ('Polygon', 'MultiPolygon') THEN 0D
     ELSE aggregate(g.parts, 0D, (acc, part) -> acc + aggregate(sequence(0, size(part) - 1), 0D,
            (a2, k) -> a2 + (CASE WHEN k = 0 THEN 1D ELSE -1D END) * abs(aggregate(sequence(0, size(part[k]) - 1), 0D,
              (a3, i) -> a3 + part[k][i].x * part[k][(i + 1) % size(part[k])].y
                            - part[k][(i + 1) % size(part[k])].x * part[k][i].y) / 2))) END"""),
    "ST_Length": (f"g {_G}", "DOUBLE", """
CASE WHEN g IS NULL THEN NULL WHEN g.kind IN ('Point', 'MultiPoint') THEN 0D
     ELSE aggregate(g.parts, 0D, (acc, part) -> acc + aggregate(part, 0D, (a2, r) -> a2 +
            aggregate(sequence(0, greatest(size(r) - 2, 0)), 0D,
              (a3, i) -> a3 + CASE WHEN size(r) >= 2 THEN hypot(r[i + 1].x - r[i].x, r[i + 1].y - r[i].y) ELSE 0D END)))
END"""),
    "ST_Transform": (f"g {_G}, srid INT", _G, """
CASE WHEN srid = 4326 THEN g
     WHEN srid = 3857 THEN mw_geometry(g.kind, transform(g.parts, p -> transform(p, r -> transform(r,
          v -> named_struct('x', 6378137D * radians(v.x), 'y', 6378137D * ln(tan(pi() / 4 + radians(v.y) / 2)))))))
     ELSE raise_error('ST_Transform supports EPSG 4326 and 3857') END"""),
    "ST_SnapToGrid": (f"g {_G}, size DOUBLE", _G, """
mw_geometry(g.kind, transform(g.parts, p -> transform(p, r -> transform(r,
  v -> named_struct('x', bround(v.x / size, 0) * size, 'y', bround(v.y / size, 0) * size)))))"""),
    "ST_AsText": (f"g {_G}", "STRING", """
CASE WHEN g IS NULL THEN NULL
  WHEN g.kind = 'Point' THEN concat('POINT(', CAST(g.parts[0][0][0].x AS STRING), ' ', CAST(g.parts[0][0][0].y AS STRING), ')')
  WHEN g.kind = 'LineString' THEN concat('LINESTRING(', array_join(transform(g.parts[0][0],
       v -> concat(CAST(v.x AS STRING), ' ', CAST(v.y AS STRING))), ', '), ')')
  WHEN g.kind = 'Polygon' THEN concat('POLYGON(', array_join(transform(g.parts[0], r -> concat('(', array_join(
       transform(r, v -> concat(CAST(v.x AS STRING), ' ', CAST(v.y AS STRING))), ', '), ')')), ', '), ')')
  ELSE concat('MULTIPOLYGON(', array_join(transform(g.parts, p -> concat('(', array_join(transform(p, r -> concat('(',
       array_join(transform(r, v -> concat(CAST(v.x AS STRING), ' ', CAST(v.y AS STRING))), ', '), ')')), ', '), ')')),
       ', '), ')') END"""),
    "ST_AsGeoJSON": (f"g {_G}", "STRING", f"""
CASE WHEN g IS NULL THEN NULL ELSE concat('{{"type":"', g.kind, '","coordinates":',
  CASE WHEN g.kind = 'Point' THEN to_json(array(g.parts[0][0][0].x, g.parts[0][0][0].y))
       WHEN g.kind = 'LineString' THEN to_json(transform(g.parts[0][0], v -> {_COORD}))
       WHEN g.kind = 'Polygon' THEN to_json(transform(g.parts[0], r -> transform(r, v -> {_COORD})))
       ELSE to_json(transform(g.parts, p -> transform(p, r -> transform(r, v -> {_COORD})))) END, '}}') END"""),
    "ST_GeomFromText": ("w STRING", _G, f"""
mw_geometry(
  CASE upper(regexp_extract(trim(w), '^([A-Za-z]+)', 1)) WHEN 'POINT' THEN 'Point' WHEN 'LINESTRING' THEN 'LineString'
       WHEN 'POLYGON' THEN 'Polygon' WHEN 'MULTIPOLYGON' THEN 'MultiPolygon' END,
  CASE upper(regexp_extract(trim(w), '^([A-Za-z]+)', 1))
    WHEN 'POINT' THEN array(array(transform(array(regexp_replace(w, '^[^(]*[(]|[)][^)]*$', '')),
                     v -> {_VERTEX_FROM_TEXT})))
    WHEN 'LINESTRING' THEN array(array(transform(split(regexp_replace(w, '^[^(]*[(]|[)][^)]*$', ''), ','),
                     v -> {_VERTEX_FROM_TEXT})))
    WHEN 'POLYGON' THEN array(transform(split(regexp_replace(regexp_replace(w, ' *([(),]) *', '$1'),
                     '^[^(]*[(][(]|[)][)]$', ''), '[)],[(]'), r -> {_RING_FROM_TEXT}))
    WHEN 'MULTIPOLYGON' THEN transform(split(regexp_replace(regexp_replace(w, ' *([(),]) *', '$1'),
                     '^[^(]*[(][(][(]|[)][)][)]$', ''), '[)][)],[(][(]'),
                     p -> transform(split(p, '[)],[(]'), r -> {_RING_FROM_TEXT}))
  END)"""),
    "ST_GeomFromGeoJSON": ("j STRING", _G, """
mw_geometry(from_json(j, 'type STRING').type,
  CASE from_json(j, 'type STRING').type
    WHEN 'Point' THEN array(array(array(named_struct('x', from_json(j, 'coordinates ARRAY<DOUBLE>').coordinates[0],
                                                     'y', from_json(j, 'coordinates ARRAY<DOUBLE>').coordinates[1]))))
    WHEN 'LineString' THEN array(array(transform(from_json(j, 'coordinates ARRAY<ARRAY<DOUBLE>>').coordinates,
                                                 c -> named_struct('x', c[0], 'y', c[1]))))
    WHEN 'Polygon' THEN array(transform(from_json(j, 'coordinates ARRAY<ARRAY<ARRAY<DOUBLE>>>').coordinates,
                                        r -> transform(r, c -> named_struct('x', c[0], 'y', c[1]))))
    WHEN 'MultiPolygon' THEN transform(from_json(j, 'coordinates ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>').coordinates,
                                       p -> transform(p, r -> transform(r, c -> named_struct('x', c[0], 'y', c[1]))))
  END)"""),
}


def _ring_position(ring: str, px: str = "px", py: str = "py") -> str:
    """SQL for a point's position against one closed ring: 1 inside, 0 on an edge, -1 outside.

    Written out per call site: a SQL function cannot take a lambda variable as an argument.
    """
    r = ring
    j = f"(i + 1) % size({r})"
    on_edge = (f"abs(({r}[{j}].x - {r}[i].x) * ({py} - {r}[i].y) - ({r}[{j}].y - {r}[i].y) * ({px} - {r}[i].x)) "
               f"<= 1e-12 * greatest(abs({r}[{j}].x - {r}[i].x), abs({r}[{j}].y - {r}[i].y), 1e-300) "
               f"AND {px} BETWEEN least({r}[i].x, {r}[{j}].x) - 1e-12 AND greatest({r}[i].x, {r}[{j}].x) + 1e-12 "
               f"AND {py} BETWEEN least({r}[i].y, {r}[{j}].y) - 1e-12 AND greatest({r}[i].y, {r}[{j}].y) + 1e-12")
    crosses = (f"CASE WHEN (({r}[i].y > {py}) <> ({r}[{j}].y > {py})) AND ({px} < ({r}[{j}].x - {r}[i].x) * "
               f"({py} - {r}[i].y) / ({r}[{j}].y - {r}[i].y) + {r}[i].x) THEN 1 ELSE 0 END")
    return (f"(CASE WHEN exists(sequence(0, size({r}) - 1), i -> {on_edge}) THEN 0 "
            f"WHEN aggregate(sequence(0, size({r}) - 1), 0, (acc, i) -> acc + {crosses}) % 2 = 1 THEN 1 ELSE -1 END)")


_SHELL = _ring_position("q[0]")
_HOLE = _ring_position("h")

_AREAL = "{}.kind IN ('Polygon', 'MultiPolygon')"
_NESTED = "a.xmin >= b.xmin AND a.xmax <= b.xmax AND a.ymin >= b.ymin AND a.ymax <= b.ymax"


def _reaches_into(a: str, b: str) -> str:
    """SQL that tells whether a vertex of ``a`` lies in the closed polygon ``b``."""
    shell, hole = _ring_position("q[0]", "p.x", "p.y"), _ring_position("h", "p.x", "p.y")
    return (f"({_AREAL.format(b)} AND exists(flatten(flatten({a}.parts)), p -> exists({b}.parts, q -> {shell} >= 0 "
            f"AND NOT exists(slice(q, 2, size(q)), h -> {hole} = 1))))")


def _side(p: str, q: str, r: str) -> str:
    """SQL for the side of the line from ``p`` to ``q`` on which ``r`` lies: 1, 0 or -1; 0 within rounding."""
    turn = f"(({q}.x - {p}.x) * ({r}.y - {p}.y) - ({q}.y - {p}.y) * ({r}.x - {p}.x))"
    return f"(CASE WHEN abs{turn} <= 1e-12 * greatest(abs({q}.x - {p}.x), abs({q}.y - {p}.y)) THEN 0 ELSE sign{turn} END)"


def _spans_meet(axis: str) -> str:
    return (f"greatest(r[i].{axis}, r[i + 1].{axis}) + 1e-12 >= least(s[j].{axis}, s[j + 1].{axis}) "
            f"AND greatest(s[j].{axis}, s[j + 1].{axis}) + 1e-12 >= least(r[i].{axis}, r[i + 1].{axis})")


# Two edges meet if their boxes do and neither lies wholly on one side of the other. A point is an edge of no length.
_EDGE_PAIR = (f"{_spans_meet('x')} AND {_spans_meet('y')} "
              f"AND {_side('r[i]', 'r[i + 1]', 's[j]')} * {_side('r[i]', 'r[i + 1]', 's[j + 1]')} <= 0 "
              f"AND {_side('s[j]', 's[j + 1]', 'r[i]')} * {_side('s[j]', 's[j + 1]', 'r[i + 1]')} <= 0")
_LINES = "transform(flatten({}.parts), l -> CASE WHEN size(l) = 1 THEN array(l[0], l[0]) ELSE l END)"
_EDGES_MEET = (f"exists({_LINES.format('a')}, r -> exists({_LINES.format('b')}, s -> exists(sequence(0, size(r) - 2), i -> "
               f"exists(sequence(0, size(s) - 2), j -> {_EDGE_PAIR}))))")


def _from_python(call: str, missing: str) -> str:
    """SQL for the geometry that a Python function returns as kind and parts."""
    return f"CASE WHEN {missing} THEN NULL ELSE mw_geometry({call}.kind, {call}.parts) END"


# Point position against polygons (1 inside, 0 on the boundary, -1 outside) and the predicates on it.
FUNCTIONS.update({
    "mw_point_position": (f"g {_G}, px DOUBLE, py DOUBLE", "INT", f"""
CASE WHEN g IS NULL OR g.kind NOT IN ('Polygon', 'MultiPolygon') THEN -1
     WHEN px < g.xmin OR px > g.xmax OR py < g.ymin OR py > g.ymax THEN -1
     WHEN exists(g.parts, q -> {_SHELL} = 1
                 AND NOT exists(slice(q, 2, size(q)), h -> {_HOLE} >= 0)) THEN 1
     WHEN exists(g.parts, q -> {_SHELL} >= 0
                 AND NOT exists(slice(q, 2, size(q)), h -> {_HOLE} = 1)) THEN 0
     ELSE -1 END"""),
    "ST_Intersects": (f"a {_G}, b {_G}", "BOOLEAN", f"""
CASE WHEN a IS NULL OR b IS NULL THEN NULL
     WHEN a.xmin > b.xmax OR b.xmin > a.xmax OR a.ymin > b.ymax OR b.ymin > a.ymax THEN false
     WHEN b.kind = 'Point' AND {_AREAL.format('a')} THEN mw_point_position(a, b.xmin, b.ymin) >= 0
     WHEN a.kind = 'Point' AND {_AREAL.format('b')} THEN mw_point_position(b, a.xmin, a.ymin) >= 0
     ELSE {_reaches_into('a', 'b')} OR {_reaches_into('b', 'a')} OR {_EDGES_MEET} END"""),
    "ST_Within": (f"a {_G}, b {_G}", "BOOLEAN", f"""
CASE WHEN a IS NULL OR b IS NULL THEN NULL WHEN a.kind = 'Point' THEN mw_point_position(b, a.xmin, a.ymin) = 1
     ELSE mw_lies_within(CASE WHEN a.kind <> 'Point' AND {_NESTED} THEN to_json(a.parts) END, a.kind,
                         CASE WHEN a.kind <> 'Point' AND {_NESTED} THEN to_json(b.parts) END) END"""),
    "ST_Contains": (f"a {_G}, b {_G}", "BOOLEAN", "ST_Within(b, a)"),
    "ST_Distance": (f"a {_G}, b {_G}", "DOUBLE", """
CASE WHEN a IS NULL OR b IS NULL THEN NULL
     WHEN a.kind = 'Point' AND b.kind = 'Point' THEN hypot(b.xmin - a.xmin, b.ymin - a.ymin)
     WHEN ST_Intersects(a, b) THEN 0D
     ELSE mw_gap(CASE WHEN a.kind <> 'Point' OR b.kind <> 'Point' THEN to_json(a.parts) END, to_json(b.parts)) END"""),
    "ST_MakeEnvelope": ("x0 DOUBLE, y0 DOUBLE, x1 DOUBLE, y1 DOUBLE", _G, "mw_geometry('Polygon', array(array(array("
                        + ", ".join(_V.format(x=x, y=y) for x, y in (("x0", "y0"), ("x1", "y0"), ("x1", "y1"), ("x0", "y1"), ("x0", "y0")))
                        + "))))"),
    "ST_Envelope": (f"g {_G}", _G, "CASE WHEN g.kind = 'Point' THEN g ELSE ST_MakeEnvelope(g.xmin, g.ymin, g.xmax, g.ymax) END"),
    "ST_Intersection": (f"a {_G}, b {_G}", _G, _from_python("mw_intersection(to_json(a.parts), to_json(b.parts))", "a IS NULL OR b IS NULL")),
    "ST_Union": (f"members ARRAY<{_G}>", _G, _from_python("mw_union(to_json(transform(members, m -> m.parts)))", "members IS NULL")),
    "ST_Buffer": (f"g {_G}, radius DOUBLE", _G, _from_python("mw_buffer(to_json(g.parts), g.kind, radius)", "g IS NULL OR radius IS NULL")),
})


@F.arrow_udf(T.BinaryType())
def as_binary(shapes: pa.Array) -> pa.Array:
    """Well-known binary of each geometry; in a session with these functions it replaces Spark's own of that name."""
    rows = [shape or {"kind": None, "parts": None} for shape in shapes.to_pylist()]
    found = wkb.func(*(pd.Series([row[name] for row in rows], dtype=object) for name in ("kind", "parts")))
    return pa.array(found, pa.binary())


# Names with a small prefix serve the SQL functions above only.
PYTHON_FUNCTIONS = {"mw_lies_within": overlay.lies_within, "mw_gap": overlay.gap, "ST_AsBinary": as_binary,
                    "mw_intersection": overlay.cut_parts, "mw_union": overlay.united_parts, "mw_buffer": overlay.grown_parts}


def register_geometry_functions(spark: SparkSession) -> None:
    """Create (or replace) the ST_* SQL functions in the session."""
    for name, function in PYTHON_FUNCTIONS.items():
        spark.udf.register(name, function)
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def geometry_sql(spark: SparkSession, query: str, layers: list[DataFrame]) -> DataFrame:
    """The SQL node with the ST_* functions available."""
    register_geometry_functions(spark)
    return sql_layers(spark, query, layers)


# Trip points, the line between them, a triangle, and text round trips, in SQL.
TRIP_GEOMETRY_SQL = """
WITH g AS (
  SELECT trip_id,
         ST_MakePoint(origin_longitude, origin_latitude) AS o,
         ST_MakePoint(destination_longitude, destination_latitude) AS d,
         ST_MakePoint(destination_longitude, origin_latitude) AS c
  FROM $t0),
l AS (SELECT trip_id, o, d, c, ST_MakeLine(array(o, d)) AS line FROM g)
SELECT trip_id,
       ST_AsGeoJSON(line) AS line_geojson,
       ST_Area(ST_MakePolygon(ST_MakeLine(array(o, d, c, o)))) AS triangle_area,
       CASE WHEN line IS NULL THEN NULL
            ELSE ST_GeomFromText(ST_AsText(line)) = line AND ST_GeomFromGeoJSON(ST_AsGeoJSON(line)) = line END
         AS round_trip
FROM l
"""

# Planar measures in degrees of boundaries, road edges and trips, in SQL.
PLANAR_MEASURES_SQL = """
SELECT 'region' AS kind, CAST(region_id AS BIGINT) AS id, ST_Area(ST_GeomFromText(boundary)) AS measure FROM $t0
UNION ALL
SELECT 'edge', edge_id, ST_Length(ST_GeomFromText(geometry)) FROM $t1
UNION ALL
SELECT 'trip', trip_id, ST_Distance(ST_MakePoint(origin_longitude, origin_latitude),
                                    ST_MakePoint(destination_longitude, destination_latitude)) FROM $t2
"""

# Web Mercator metres and 0.01-degree snapping of current places, in SQL.
REPROJECT_SQL = """
SELECT place_id,
       ST_X(ST_Transform(ST_MakePoint(longitude, latitude), 3857)) AS x,
       ST_Y(ST_Transform(ST_MakePoint(longitude, latitude), 3857)) AS y,
       ST_X(ST_SnapToGrid(ST_MakePoint(longitude, latitude), 0.01D)) AS snap_lon,
       ST_Y(ST_SnapToGrid(ST_MakePoint(longitude, latitude), 0.01D)) AS snap_lat
FROM $t0
"""


# Places intersecting and strictly within each state, in SQL.  The join is an
# equi-join on one-degree grid cells (states explode into the cells their
# boxes cover, places fall into one), so no pair outside a shared cell is formed.
STATE_RELATIONS_SQL = """
WITH s AS (SELECT region_id, ST_GeomFromText(boundary) AS g FROM $t0 WHERE level = 'STATE'),
cells AS (SELECT region_id, g, cx, cy FROM s
          LATERAL VIEW explode(sequence(CAST(floor(g.xmin) AS BIGINT), CAST(floor(g.xmax) AS BIGINT))) xs AS cx
          LATERAL VIEW explode(sequence(CAST(floor(g.ymin) AS BIGINT), CAST(floor(g.ymax) AS BIGINT))) ys AS cy),
p AS (SELECT ST_MakePoint(longitude, latitude) AS pt,
             CAST(floor(longitude) AS BIGINT) AS cx, CAST(floor(latitude) AS BIGINT) AS cy FROM $t1),
m AS (SELECT c.region_id, ST_Intersects(c.g, p.pt) AS hit, ST_Within(p.pt, c.g) AS inside
      FROM cells c JOIN p ON c.cx = p.cx AND c.cy = p.cy)
SELECT s.region_id, count_if(m.hit) AS n_intersects, count_if(m.inside) AS n_within
FROM s LEFT JOIN m ON m.region_id = s.region_id
GROUP BY s.region_id
"""


def sql_geo_relate(spark: SparkSession, base: str) -> DataFrame:
    from mapweave.plans.places import load_current_places
    return geometry_sql(spark, STATE_RELATIONS_SQL, [read_table(spark, base, "boundaries"),
                                                     load_current_places(spark, base)])


def sql_geo_construct(spark: SparkSession, base: str) -> DataFrame:
    return geometry_sql(spark, TRIP_GEOMETRY_SQL, [read_table(spark, base, "trips")])


def sql_geo_measure(spark: SparkSession, base: str) -> DataFrame:
    return geometry_sql(spark, PLANAR_MEASURES_SQL, [read_table(spark, base, t) for t in ("boundaries", "roads", "trips")])


def sql_geo_reproject(spark: SparkSession, base: str) -> DataFrame:
    from mapweave.plans.places import load_current_places
    return geometry_sql(spark, REPROJECT_SQL, [load_current_places(spark, base)])
