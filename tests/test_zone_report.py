"""The zone report and its SQL functions against all pairs of shapes, and against shapes with known answers."""

import math
import os

import pytest
from mapweave.plans import sql_geometry, zone_report


def rows_of(*shapes):
    return [(number, level, text) for number, (level, text) in enumerate(shapes)]


def box(x0, y0, x1, y1):
    return f"POLYGON(({x0} {y0},{x1} {y0},{x1} {y1},{x0} {y1},{x0} {y0}))"


def parts(text):
    """Polygon parts of WKT text, read without the library."""
    polygons = text[text.index("(") + 1:-1].split(")),((") if text.startswith("MULTI") else [text[text.index("("):]]
    return [[[tuple(map(float, v.split())) for v in ring.strip("() ").split(",")] for ring in polygon.split("),(")] for polygon in polygons]


def test_shared_edges_far_towns_and_missing_layers(spark):
    """A zone that shares its edges, one far from all towns, and no towns at all."""
    def report(*shapes):
        layer = spark.createDataFrame(rows_of(*shapes), "region_id int, level string, boundary string")
        return {row["region_id"]: row for row in sql_geometry.geometry_sql(spark, zone_report.ZONE_REPORT_SQL, [layer]).collect()}

    found = report(("CUSTOM", box(0, 0, 2, 2)), ("TOWN", box(0, 0, 1, 1)), ("STATE", box(0, 0, 2, 2)), ("DISTRICT", box(2, 2, 3, 3)),
                   ("CUSTOM", box(60, 40, 61, 41)), ("TOWN", None), ("TOWN", box(2, 0, 3, 2)))
    assert [found[0][c] for c in ("districts_met", "towns_inside", "states_around", "town_distance")] == [1, 1, 1, 0.0]
    assert found[0]["merged_area"] == pytest.approx(6.0)
    assert found[0]["reach_area"] == pytest.approx(4 + 0.8 + math.pi * 0.01, rel=1e-3)
    assert found[4]["town_distance"] == pytest.approx(math.hypot(57, 38))
    assert [found[4][c] for c in ("districts_met", "towns_inside", "states_around")] == [0, 0, 0]
    assert report(("CUSTOM", box(0, 0, 2, 2)))[0]["town_distance"] is None
    assert report(("TOWN", box(0, 0, 2, 2))) == {}


def test_functions_on_lines_points_and_holes(spark):
    sql_geometry.register_geometry_functions(spark)
    ring = "POLYGON((0 0,4 0,4 4,0 4,0 0),(1 1,3 1,3 3,1 3,1 1))"
    row = spark.sql(f"""
      WITH t AS (SELECT ST_GeomFromText('{ring}') AS r, ST_GeomFromText('{box(1.5, 1.5, 2, 2)}') AS i,
                        ST_GeomFromText('LINESTRING(-1 2,0.5 2)') AS l, ST_MakePoint(2, 2) AS p)
      SELECT ST_Intersects(r, i), ST_Distance(r, i), ST_Distance(p, r), ST_Intersects(l, r), ST_Within(l, r), ST_Distance(l, p),
             ST_Area(ST_Union(array(r, i))), ST_Intersects(p, l), ST_Contains(r, NULL), ST_Area(ST_Buffer(p, 1)), ST_Area(ST_Buffer(r, 0.5)) FROM t""").first()
    assert list(row)[:9] == [False, 0.5, 1.0, True, False, 1.5, 12.25, False, None]
    assert row[9] == pytest.approx(math.pi, rel=0.01)
    assert row[10] == pytest.approx(16 + 8 + math.pi / 4 - 1, rel=0.01)
