"""Spark session setup shared by jobs, tests and command-line runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution (coalescing
# small shuffles, splitting skewed join partitions), Arrow for pandas UDFs, and
# removal of checkpoints that no DataFrame needs any more.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_spark(app: str = "mapweave", master: str | None = None,
              shuffle_partitions: int | None = None,
              extra: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster, leave ``master`` unset so the launcher's setting wins.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, which every executor must reach.

    It is the one the session names in ``spark.checkpoint.dir``; without a name, a folder in the
    warehouse is taken.
    """
    sc = spark.sparkContext
    named = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    folder = named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")
