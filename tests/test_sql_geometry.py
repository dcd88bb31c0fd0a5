"""The ST_* SQL functions agree with the geometry column expressions."""

import os

import pytest
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.plans import regions, sql_geometry
from tests.conftest import data_root


@pytest.mark.parametrize("sql_job,frame_job,key", [
    (sql_geometry.sql_geo_construct, regions.trip_geometries, "trip_id"),
    (sql_geometry.sql_geo_reproject, regions.reproject_places, "place_id"),
])
def test_sql_jobs_equal_dataframe_jobs(spark, sql_job, frame_job, key):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root(), folder)
        a = sorted(map(tuple, sql_job(spark, base).collect()), key=repr)
        b = sorted(map(tuple, frame_job(spark, base).collect()), key=repr)
        assert a == b


def test_text_parsers_agree(spark):
    sql_geometry.register_geometry_functions(spark)
    base = os.path.join(data_root(), "odd")
    b = spark.read.parquet(os.path.join(base, "boundaries.parquet")).where(F.col("boundary").isNotNull())
    b.createOrReplaceTempView("mw_test_boundaries")
    via_sql = {r["region_id"]: r["g"] for r in spark.sql(
        "SELECT region_id, ST_GeomFromText(boundary) AS g FROM mw_test_boundaries").collect()}
    via_cols = {r["region_id"]: r["g"] for r in b.select("region_id", G.from_wkt(F.col("boundary")).alias("g")).collect()}
    assert via_sql == via_cols
    texts = {r["region_id"]: r["t"] for r in spark.sql(
        "SELECT region_id, ST_AsText(ST_GeomFromText(boundary)) AS t FROM mw_test_boundaries").collect()}
    cols = {r["region_id"]: r["t"] for r in b.select("region_id", G.to_wkt(G.from_wkt(F.col("boundary"))).alias("t")).collect()}
    assert texts == cols
