"""Grid jobs over the towns of the boundary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.operators import grids, ids, scoring, spatial
from mapweave.operators.nearest import nearest
from mapweave.plans.overlays import area_weighted
from mapweave.plans.places import load_current_places, regions
from mapweave.sources.tables import read_table


def towns(spark: SparkSession, base: str) -> DataFrame:
    return regions(read_table(spark, base, "boundaries"), "TOWN").select("region_id", "geometry")


def grid_square(spark: SparkSession, base: str, cell_km: float = 5.0) -> DataFrame:
    return grids.grid_square(towns(spark, base), cell_km)


def grid_geohash(spark: SparkSession, base: str, precision: int = 6) -> DataFrame:
    return grids.grid_geohash(towns(spark, base), precision)


def grid_hexagon(spark: SparkSession, base: str, side_km: float = 2.0, inner: bool = False) -> DataFrame:
    return grids.grid_hexagon(towns(spark, base), side_km, inner)


def grid_global_hex(spark: SparkSession, base: str, resolution: int = 7) -> DataFrame:
    return grids.grid_global_hex(towns(spark, base), resolution)


def site_suitability_grid(spark: SparkSession, base: str, side_km: float = 10.0) -> DataFrame:
    """Rank the hexagons wholly inside the districts as sites: many people and places, and a hospital near by.

    People count twice as much as places and as the distance to a hospital, each scaled to its range over all cells.
    """
    boundaries = read_table(spark, base, "boundaries")
    cells = ids.materialize(grids.grid_hexagon(regions(boundaries, "DISTRICT").select("geometry"), side_km, inner=True)
                            .select("grid_id", "longitude", "latitude", G.from_wkt(F.col("geometry")).alias("geometry")))
    people = area_weighted(cells, "grid_id", regions(boundaries, "PINCODE"), ["population"])
    places = load_current_places(spark, base).select("place_id", "subcategory", F.col("longitude").alias("px"), F.col("latitude").alias("py"))
    inside = spatial.point_polygon_join(places.select("place_id", "px", "py"), "px", "py", cells.select("grid_id", "geometry"), "geometry")
    counts = inside.groupBy("grid_id").agg(F.count(F.lit(1)).alias("place_count"))
    hospitals = places.where(F.col("subcategory") == "hospital").select("place_id", "px", "py")
    distances = nearest(cells, "longitude", "latitude", "grid_id", hospitals, "px", "py", "place_id").select(
        "grid_id", (F.col("distance_m") / 1000).alias("hospital_km"))
    found = ids.materialize(cells.drop("geometry").join(people, "grid_id").join(counts, "grid_id", "left").join(distances, "grid_id", "left")
                            .withColumn("place_count", F.coalesce("place_count", F.lit(0)).cast("long")))
    weights = {"population": 2.0, "place_count": 1.0, "hospital_km": -1.0}
    ranges = found.agg(*(f(name).cast("double").alias(f"{f.__name__}_{name}") for name in weights for f in (F.min, F.max))).first()

    def scaled(name: str):
        least, most = ranges[f"min_{name}"], ranges[f"max_{name}"]
        value = (F.col(name) - least) / (most - least) if least != most else F.lit(0.0)
        return F.when(F.col(name).isNotNull(), value)

    score = F.coalesce(sum(weight * scaled(name) for name, weight in weights.items()), F.lit(0.0))
    return ids.ranked(found.withColumn("score", score), [F.col("score").desc(), F.col("grid_id").asc()], "rank").select(
        "grid_id", "longitude", "latitude", "population", "place_count", "hospital_km", "score", "rank")


def grid_place_density(spark: SparkSession, base: str, cell_km: float = 5.0) -> DataFrame:
    """Square grid over the towns, current places per cell, min-max score and rank."""
    cells = grids.grid_square(towns(spark, base), cell_km).select(
        "grid_id", G.from_wkt(F.col("geometry")).alias("cell"))
    cells = ids.materialize(cells)
    places = load_current_places(spark, base).select(
        "place_id", F.col("longitude").alias("__px"), F.col("latitude").alias("__py"))
    pairs = spatial.point_polygon_join(places, "__px", "__py", cells, "cell")
    counts = pairs.groupBy("grid_id").agg(F.count(F.lit(1)).alias("place_count"))
    t = (cells.select("grid_id").join(counts, "grid_id", "left")
         .withColumn("place_count", F.coalesce("place_count", F.lit(0)).cast("long")))
    scored = scoring.weighted_score(t, [("place_count", "MinMax", 1.0)], "score")
    out = ids.ranked(scored, [F.col("score").desc(), F.col("grid_id").asc()], "rank")
    return out.select("grid_id", "place_count", "score", "rank")
