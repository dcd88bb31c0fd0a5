"""The history of places from repeated crawls."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.operators.ids import dense_ids
from mapweave.plans.places import PLACE_COLUMNS
from mapweave.session import shared_folder
from mapweave.sources.stored import newest_version, replace_table, stored_table
from mapweave.sources.tables import read_table

STATE_COLUMNS = [c for c in PLACE_COLUMNS if c not in ("place_id", "updated_at")]
HISTORY_COLUMNS = ["place_id", "valid_from", "valid_to", "observations", *STATE_COLUMNS]


def place_periods(observations: DataFrame) -> DataFrame:
    """One row for each longest run of successive observations of a place that agree in all other columns.

    Observations are numbered over all places, and neighbours meet by number, so a place with very many of them
    is spread over many tasks. A period has as many observations as lie between its number and that of the next
    period, whichever place that belongs to.
    """
    rows = dense_ids(observations.select(*PLACE_COLUMNS).distinct(), [F.col("place_id"), F.col("updated_at")], "n")
    state = F.struct("place_id", *STATE_COLUMNS)
    before = rows.select((F.col("n") + 1).alias("n"), state.alias("before"))
    starts = dense_ids(rows.join(before, "n", "left").where(~state.eqNullSafe(F.col("before"))).drop("before"), [F.col("n")], "period")
    after = starts.select((F.col("period") - 1).alias("period"), F.struct("place_id", "updated_at", "n").alias("next"))
    total = rows.agg(F.max("n").alias("total"))
    return (starts.join(after, "period", "left").join(F.broadcast(total))
            .withColumn("valid_from", F.col("updated_at"))
            .withColumn("valid_to", F.when(F.col("next.place_id") == F.col("place_id"), F.col("next.updated_at")))
            .withColumn("observations", F.coalesce("next.n", F.col("total") + 1) - F.col("n")).select(*HISTORY_COLUMNS))


def update_place_history(spark: SparkSession, observations: DataFrame, store: str) -> DataFrame:
    """Add observations to the history stored under ``store`` and return it.

    Periods are made again for the places that have new observations, from all of theirs, so late ones split or
    extend earlier periods, and known ones change nothing. The history is written before the observations: after
    a failure between the two, the next run takes the same observations as new again.
    """
    new = observations.select(*PLACE_COLUMNS).distinct()
    if not newest_version(spark, f"{store}/observations"):
        history = replace_table(place_periods(new), f"{store}/history")
        replace_table(new, f"{store}/observations")
        return history
    known = stored_table(spark, f"{store}/observations")
    new = new.join(known, ["place_id", "updated_at"], "left_anti")
    if new.isEmpty():
        return stored_table(spark, f"{store}/history")
    touched = new.select("place_id").distinct()
    everything = known.unionByName(new)
    periods = place_periods(everything.join(touched, "place_id", "left_semi"))
    kept = stored_table(spark, f"{store}/history").join(touched, "place_id", "left_anti")
    history = replace_table(kept.unionByName(periods), f"{store}/history")
    replace_table(everything, f"{store}/observations")
    return history


def place_history(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Every state in which a place was seen, and how long it held. ``store`` defaults to a new shared folder."""
    return update_place_history(spark, read_table(spark, base, "places"), store or f"{shared_folder(spark)}/places-{uuid.uuid4().hex}")


_STATE = ", ".join(STATE_COLUMNS)
# Reference SQL (DuckDB, tables as views under their names), used as a test.
PLACE_PERIODS_DUCKDB_SQL = f"""
WITH seen AS (SELECT DISTINCT place_id, updated_at, {_STATE} FROM places),
  changes AS (SELECT *, row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER w OR row_number() OVER w = 1 AS starts
              FROM seen WINDOW w AS (PARTITION BY place_id ORDER BY updated_at)),
  runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY place_id ORDER BY updated_at) AS run FROM changes),
  periods AS (SELECT place_id, run, min(updated_at) AS valid_from, count(*) AS observations,
                     {", ".join(f"arg_min(row({c}), updated_at)[1] AS {c}" for c in STATE_COLUMNS)} FROM runs GROUP BY place_id, run)
SELECT place_id, valid_from, lead(valid_from) OVER (PARTITION BY place_id ORDER BY valid_from) AS valid_to, observations, {_STATE}
FROM periods
"""
