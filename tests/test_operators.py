"""General spatial join, aggregate and pivot operators, and layer file round trips."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.operators import joins
from mapweave.sources import files


@pytest.fixture(scope="module")
def layers(spark):
    rnd = random.Random(17)
    squares = []
    for i in range(12):
        x, y = rnd.randint(0, 8), rnd.randint(0, 8)
        w, h = rnd.randint(1, 4), rnd.randint(1, 4)
        squares.append((i, f"z{i % 3}", f"POLYGON(({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))",
                        (x, y, x + w, y + h)))
    # Half-unit coordinates put points on edges and corners of the squares.
    points = [(f"p{i}", rnd.choice(["a", "b", None]), rnd.randint(0, 24) / 2, rnd.randint(0, 24) / 2,
               float(rnd.randint(1, 5))) for i in range(120)]
    base = spark.createDataFrame([(i, z, w) for i, z, w, _ in squares], "rid int, zone string, w string") \
        .withColumn("geometry", G.from_wkt(F.col("w"))).drop("w")
    other = joins.point_layer(spark.createDataFrame(points, "pid string, cat string, x double, y double, v double"),
                              "x", "y")
    return base, other, squares, points


def _inside(p, box):
    return box[0] <= p[2] <= box[2] and box[1] <= p[3] <= box[3]


def test_spatial_join_inner_left_right(layers):
    base, other, squares, points = layers
    inner = {(r["rid_b"], r["pid_j"]) for r in joins.spatial_join(base, other, "inner", "intersects",
                                                                  ["rid"], ["pid"]).collect()}
    want = {(i, p[0]) for i, _, _, box in squares for p in points if _inside(p, box)}
    assert inner == want
    left = joins.spatial_join(base, other, "left", "intersects", ["rid"], ["pid"]).collect()
    unmatched = {i for i, _, _, box in squares if not any(_inside(p, box) for p in points)}
    assert {r["rid_b"] for r in left if r["pid_j"] is None} == unmatched
    right = joins.spatial_join(base, other, "right", "intersects", ["rid"], ["pid"]).collect()
    assert all((r["geometry"] is None) == (r["pid_j"] is None) for r in right)
    assert len(right) == len(inner) + len(unmatched)


def test_spatial_aggregate_matches_brute_force(layers):
    base, other, squares, points = layers
    out = {r["rid"]: r for r in joins.spatial_aggregate(
        base, other, "intersects", [{"function": "count"}, {"function": "sum", "attribute": "v", "alias": "total"},
                                    {"function": "max", "attribute": "v"}]).collect()}
    for i, _, _, box in squares:
        vs = [p[4] for p in points if _inside(p, box)]
        assert out[i]["count"] == len(vs)
        assert out[i]["total"] == (sum(vs) if vs else None)
        assert out[i]["max"] == (max(vs) if vs else None)


def test_spatial_pivot_counts_every_category(layers):
    base, other, squares, points = layers
    out = joins.spatial_pivot(base, other, "intersects", "cat", {"function": "count"})
    assert out.columns[-2:] == ["a", "b"]
    rows = {r["rid"]: r for r in out.collect()}
    for i, _, _, box in squares:
        for c in ("a", "b"):
            assert rows[i][c] == sum(1 for p in points if p[1] == c and _inside(p, box))


def test_geojson_file_round_trip(spark, scratch_dir):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "A", "category": "x", "value": "2.5"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"name": "B", "value": "n/a"}, "geometry": None}]}
    path = os.path.join(scratch_dir, "layer.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    rows = files.read_geojson(spark, path).orderBy("feature_no").collect()
    assert [r["name"] for r in rows] == ["A", "B"]
    assert rows[0]["value"] == 2.5 and rows[1]["value"] is None
    assert rows[0]["geometry"] == "POLYGON((0.0 0.0, 1.0 0.0, 1.0 1.0, 0.0 0.0))"
    assert rows[1]["geometry"] is None


def test_csv_file_layer(spark, scratch_dir):
    # A made-up upload: latitude and longitude aliases, a quoted name with a comma, one bad row.
    path = os.path.join(scratch_dir, "sites.csv")
    with open(path, "w") as fh:
        fh.write('id,name,category,value,Lat,lng\n1,"A, one",x,3,28.5,77.25\n2,B,y,NA,bad,77\n3,C,z,4.5, 28 ,76\n')
    rows = files.read_csv_layer(spark, path).orderBy("feature_no").collect()
    assert [(r["feature_no"], r["_gid"], r["name"]) for r in rows] == [(1, 1, "A, one"), (3, 2, "C")]
    assert rows[0]["geometry"] == "POINT(77.25 28.5)"


def test_written_layer_reads_back(spark, scratch_dir, layers):
    base = layers[0]
    path = os.path.join(scratch_dir, "stored")
    files.write_layer(base, path, cell_deg=2.0, files=3)
    back = files.read_layer(spark, path)
    assert back.count() == base.count()
    a = {r["rid"]: r["geometry"]["parts"] for r in back.collect()}
    b = {r["rid"]: r["geometry"]["parts"] for r in base.collect()}
    assert a == b


def test_district_road_edges_counts_intersecting_edges(spark):
    from mapweave.plans import regions
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = {r["region_id"]: r for r in regions.district_road_edges(spark, base).collect()}
    b = spark.read.parquet(os.path.join(base, "boundaries.parquet")).where("level = 'DISTRICT' AND boundary IS NOT NULL") \
        .select("region_id", G.from_wkt(F.col("boundary")).alias("g"))
    r = spark.read.parquet(os.path.join(base, "roads.parquet")).select(
        "edge_id", "length_m", G.from_wkt(F.col("geometry")).alias("h"))
    # Brute force: every district against every edge.
    brute = (b.crossJoin(r).where(G.intersects(F.col("g"), F.col("h")))
             .groupBy("region_id").agg(F.count(F.lit(1)).alias("n"), F.sum("length_m").alias("m")).collect())
    for row in brute:
        assert out[row["region_id"]]["edges"] == row["n"]
        assert out[row["region_id"]]["length_km"] == pytest.approx(row["m"] / 1000.0)
    assert sum(v["edges"] for v in out.values()) == sum(row["n"] for row in brute)
