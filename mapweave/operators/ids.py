"""Dense 1..n ids and ranks without moving a table into one partition.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to a
single task.  Instead we range-partition and sort by the ordering, number
rows inside each partition, and add each partition's offset, found from a
per-partition count (one row per partition) that is broadcast back.
The sorted table is checkpointed first so both passes see the same layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapweave.session import shared_folder

_PID = "__mw_pid"
_LOCAL = "__mw_local"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the session's shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def dense_ids(df: DataFrame, order: list[Column], name: str = "_gid",
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which should be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn(_PID, F.spark_partition_id())
                 .withColumn(_LOCAL, F.monotonically_increasing_id()))
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy(_PID).agg(F.count(F.lit(1)).alias("__mw_n"))
    offsets = counts.select(
        _PID,
        (F.sum("__mw_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__mw_off"))
    # ``offsets`` has one row per partition, so broadcasting it is bounded.
    out = sorted_df.join(F.broadcast(offsets), _PID, "left")
    local = F.col(_LOCAL) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (out.withColumn(name, F.coalesce(F.col("__mw_off"), F.lit(0)) + local + 1)
            .drop(_PID, _LOCAL, "__mw_off"))


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Gap-free 1-based rank in ``order``; ties must be broken by ``order`` itself."""
    return dense_ids(df, order, name).withColumn(name, F.col(name).cast("int"))
