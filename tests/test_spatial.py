"""Cell joins and nearest-neighbour search against brute force on small built layers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.operators import spatial


def _squares(n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, y = rnd.randint(0, 40) / 4, rnd.randint(0, 40) / 4
        w, h = rnd.randint(1, 12) / 4, rnd.randint(1, 12) / 4
        rows.append((i, f"POLYGON(({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))", x, y, w, h))
    return rows


def _points(n, seed=5):
    rnd = random.Random(seed)
    # Quarter-degree coordinates put many points exactly on polygon edges and corners.
    return [(i, rnd.randint(0, 52) / 4, rnd.randint(0, 52) / 4) for i in range(n)]


@pytest.mark.parametrize("cell", [None, 0.3, 2.0])
def test_point_polygon_join_equals_brute_force(spark, cell):
    polys = _squares(40)
    pts = _points(300)
    pdf = spark.createDataFrame([(i, w) for i, w, *_ in polys], ["pid", "w"]).withColumn(
        "g", G.from_wkt(F.col("w")))
    qdf = spark.createDataFrame(pts, ["qid", "x", "y"])
    got = {(r["qid"], r["pid"]) for r in
           spatial.point_polygon_join(qdf, "x", "y", pdf, "g", cell=cell).select("qid", "pid").collect()}
    want = {(q, p) for q, x, y in pts for p, _, px, py, w, h in polys
            if px <= x <= px + w and py <= y <= py + h}
    assert got == want


def test_box_pairs_unique_and_complete(spark):
    polys = _squares(30)
    df = spark.createDataFrame([(i, w) for i, w, *_ in polys], ["a", "w"]).withColumn(
        "ga", G.from_wkt(F.col("w"))).drop("w")
    other = df.select(F.col("a").alias("b"), F.col("ga").alias("gb"))
    rows = spatial.box_pairs(df, "ga", other, "gb", cell=0.7).select("a", "b").collect()
    got = [(r["a"], r["b"]) for r in rows]
    assert len(got) == len(set(got))
    want = {(i, j) for i, _, x0, y0, w0, h0 in polys for j, _, x1, y1, w1, h1 in polys
            if x0 <= x1 + w1 and x1 <= x0 + w0 and y0 <= y1 + h1 and y1 <= y0 + h0}
    assert set(got) == want


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * G.MEAN_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_salted_shuffle_join_equals_broadcast(spark):
    polys = _squares(40)
    pts = _points(300)
    pdf = spark.createDataFrame([(i, w) for i, w, *_ in polys], ["pid", "w"]).withColumn(
        "g", G.from_wkt(F.col("w")))
    qdf = spark.createDataFrame(pts, ["qid", "x", "y"])
    want = {(r["qid"], r["pid"]) for r in
            spatial.point_polygon_join(qdf, "x", "y", pdf, "g", cell=1.0).select("qid", "pid").collect()}
    spark.conf.set("mapweave.broadcast.maxBytes", "0")
    spark.conf.set("mapweave.hotCell.rows", "3")
    try:
        got = {(r["qid"], r["pid"]) for r in
               spatial.point_polygon_join(qdf, "x", "y", pdf, "g", cell=1.0).select("qid", "pid").collect()}
        pairs = spatial.box_pairs(pdf.select(F.col("pid").alias("a"), F.col("g").alias("ga")), "ga",
                                  pdf.select(F.col("pid").alias("b"), F.col("g").alias("gb")), "gb", cell=0.7)
        rows = [(r["a"], r["b"]) for r in pairs.select("a", "b").collect()]
    finally:
        spark.conf.unset("mapweave.broadcast.maxBytes")
        spark.conf.unset("mapweave.hotCell.rows")
    assert got == want
    assert len(rows) == len(set(rows))
    want_pairs = {(i, j) for i, _, x0, y0, w0, h0 in polys for j, _, x1, y1, w1, h1 in polys
                  if x0 <= x1 + w1 and x1 <= x0 + w0 and y0 <= y1 + h1 and y1 <= y0 + h0}
    assert set(rows) == want_pairs


def test_cell_rasteriser_equals_general_predicate(spark):
    from mapweave.functions.raster import cells_met
    polys = ["POLYGON((0 0, 4 0, 4 4, 0 4, 0 0),(1 1, 3 1, 3 3, 1 3, 1 1))",
             "POLYGON((0.5 0.5, 6 0, 3 5, 0.5 0.5))",
             "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((3 3,4 3,4 4,3 3)))"]
    ox, w, oy, h = -0.25, 0.5, -0.5, 0.5   # grid lines fall on polygon edges and vertices
    rows = []
    for k, wkt in enumerate(polys):
        g = spark.createDataFrame([(wkt,)], "w string").select(G.from_wkt(F.col("w")).alias("g")).first()["g"]
        parts = [[[(v["x"], v["y"]) for v in ring] for ring in part] for part in g["parts"]]
        fast = set(cells_met(parts, -2, 14, -2, 12, ox, w, oy, h))
        cells = [(i, j) for i in range(-2, 15) for j in range(-2, 13)]
        df = spark.createDataFrame([(i, j, wkt) for i, j in cells], "i long, j long, w string")
        box = G.box(F.lit(ox) + F.col("i") * w, F.lit(oy) + F.col("j") * h,
                    F.lit(ox) + (F.col("i") + 1) * w, F.lit(oy) + (F.col("j") + 1) * h)
        slow = {(r["i"], r["j"]) for r in df.where(G.intersects(box, G.from_wkt(F.col("w")))).collect()}
        rows.append((k, fast == slow))
        assert fast == slow, k
