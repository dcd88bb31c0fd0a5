"""Layer files: GeoJSON and CSV readers, and a spatially clustered Parquet writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.sources.uploads import parse_csv_uploads, parse_geojson_uploads, number_features


def _files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One row per file: (upload_id = file path, file_type, body = whole text)."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("upload_id"), F.lit(kind).alias("file_type"),
                    F.col("value").alias("body")))


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON FeatureCollection files, numbered per file."""
    return number_features(parse_geojson_uploads(_files(spark, path, "geojson")))


def read_csv_layer(spark: SparkSession, path: str) -> DataFrame:
    """Features of CSV files by the coordinate-alias and WKT rules, numbered per file."""
    return number_features(parse_csv_uploads(_files(spark, path, "csv")))


def write_layer(df: DataFrame, path: str, cell_deg: float = 0.5, files: int | None = None,
                geom: str = "geometry") -> None:
    """Store a layer clustered by grid cell, so Parquet row groups carry tight bounds.

    Rows are range-partitioned on the cell of their bounding-box corner and
    sorted within files, which lets readers skip row groups by the stored
    ``xmin``..``ymax`` statistics of a bounds filter.
    """
    g = F.col(geom)
    out = (df.withColumn("xmin", g["xmin"]).withColumn("ymin", g["ymin"])
           .withColumn("xmax", g["xmax"]).withColumn("ymax", g["ymax"])
           .withColumn("__cx", F.floor(g["xmin"] / cell_deg)).withColumn("__cy", F.floor(g["ymin"] / cell_deg)))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (out.repartitionByRange(n, "__cx", "__cy").sortWithinPartitions("__cx", "__cy", "xmin", "ymin")
     .drop("__cx", "__cy").withColumn(geom, G.to_wkt(g)).write.parquet(path))


def read_layer(spark: SparkSession, path: str, geom: str = "geometry") -> DataFrame:
    """A stored layer with its WKT geometry parsed back into the geometry struct."""
    return spark.read.parquet(path).withColumn(geom, G.from_wkt(F.col(geom)))


def load_layer(spark: SparkSession, catalog: DataFrame, project_id: int, layer_id: str,
               root: str) -> DataFrame:
    """Resolve a project's layer id in the catalog and load its stored table from ``root``."""
    from mapweave.plans.projects import resolve_layer
    entry = resolve_layer(catalog, project_id, layer_id)
    return read_layer(spark, f"{root.rstrip('/')}/{entry['source']}")
