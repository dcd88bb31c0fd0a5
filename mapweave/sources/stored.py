"""Tables that jobs replace as a whole, while others may still read them.

Every write makes a new version beside the earlier ones, and readers take the newest that is complete. A
write that fails leaves the table as it was, and no stored rows are ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _numbers(spark: SparkSession, path: str, complete: bool) -> list[int]:
    found = found_paths(spark, f"{path}/version=*" + "/_SUCCESS" * complete)
    return [int(name.rpartition("version=")[2].split("/")[0]) for name in found]


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version; 0 if there is none."""
    return max(_numbers(spark, path, complete=True), default=0)


def replace_table(table: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``table`` as the newest version under ``path`` and return it as stored."""
    spark = table.sparkSession
    number = max(_numbers(spark, path, complete=False), default=0) + 1
    table.write.partitionBy(*partition_by).parquet(f"{path}/version={number}")
    return stored_table(spark, path)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table under ``path``."""
    number = newest_version(spark, path)
    if not number:
        raise FileNotFoundError(f"no stored table under {path}")
    return spark.read.parquet(f"{path}/version={number}")
