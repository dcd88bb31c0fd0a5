"""Reading the service's Parquet tables.

Every table is one Parquet dataset named after it under a base folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "boundaries", "roads", "places", "trips", "uploads", "hits", "api_keys",
    "profiles", "account_events", "projects", "object_changes",
    "container_logs", "geocodes", "workbooks",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load one table from ``base``.

    Timestamps are UTC instants and every job reads days and hours from them in UTC, so the session's
    time zone is set to it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).hits``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def schema_of(self, name: str):
        return read_table(self.spark, self.base, name).schema
