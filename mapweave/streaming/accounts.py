"""Stored role, credit and API key tables, kept current from a stream of account events.

Roles and endpoints depend on the latest event of each key only, and credits on their latest reset and on
all amounts, each counted once. So a batch is reduced to the events that still count and is added to those
stored before. Reducing them again gives the same whatever the order, the size or the repeats of batches:
a late event takes its place by its time, and a removed role does not come back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.plans.accounts import (CREDIT_BALANCES_REPLAY_DUCKDB_SQL, KEY_ENDPOINT_REPLAY_DUCKDB_SQL, ROLE_TABLES_DUCKDB_SQL,
                                     clean_events, credit_changes, key_endpoints, org_roles, project_roles)
from mapweave.session import shared_folder
from mapweave.sources.stored import found_paths, newest_version, replace_table, stored_table
from mapweave.sources.tables import read_table, table_path
from mapweave.streaming.logs import stream_source


def lasting_events(events: DataFrame) -> DataFrame:
    """The events that the current tables still depend on, in the columns of ``events``.

    That is the latest event for each role, removal, departure, endpoint and credit reset, and every credit
    amount once. Other kinds of events are left out.
    """
    kind = F.col("etype")
    owner = F.when(F.col("user_id").isNotNull(), F.array(F.lit("user"), "user_id")).otherwise(F.array(F.lit("organization"), "organization_id"))
    key = (F.when(kind.isin("org_role_set", "org_role_remove", "member_leave"), F.array("organization_id", "user_id"))
           .when(kind.isin("project_role_set", "project_role_remove"), F.array(F.col("project_id").cast("string"), "user_id"))
           .when(kind.isin("endpoint_add", "endpoint_remove"), F.array(F.col("key_id").cast("string"), "endpoint"))
           .when((kind == "credit_set") & F.col("amount").isNotNull(), owner)
           .when(kind.isin("credit_add", "credit_consume"), F.array(F.col("event_id").cast("string"))))
    # An endpoint's addition and removal replace each other; all other kinds are kept apart.
    group = F.when(kind.startswith("endpoint_"), F.lit("endpoint")).otherwise(kind)
    latest = F.max_by(F.struct(*events.columns), F.col("ord")).alias("event")
    return (clean_events(events).withColumn("key", key).where(F.col("key").isNotNull())
            .groupBy(group.alias("group"), "key").agg(latest).select("event.*"))


def _known_events(spark: SparkSession, store: str) -> DataFrame | None:
    """Events stored so far: those of the newest version, and what has come in after it."""
    number = newest_version(spark, f"{store}/events")
    parts = [spark.read.parquet(path) for path in (f"{store}/events/version={number}", f"{store}/incoming/after={number}")
             if found_paths(spark, f"{path}/*.parquet")]
    return lasting_events(parts[0].unionByName(parts[-1])) if parts else None


def store_account_tables(spark: SparkSession, keys: DataFrame, store: str) -> None:
    """Write the tables that follow from the events stored so far.

    ``keys`` are the API keys as issued. The tables under ``store`` are ``organization_roles``,
    ``project_roles``, ``credits`` and ``api_keys``.
    """
    events = _known_events(spark, store)
    if events is None:
        return
    events = replace_table(events, f"{store}/events")
    replace_table(org_roles(events), f"{store}/organization_roles")
    replace_table(project_roles(events), f"{store}/project_roles")
    replace_table(credit_changes(events), f"{store}/credits")
    replace_table(key_endpoints(keys, events).select(keys.columns), f"{store}/api_keys")


def follow_account_events(spark: SparkSession, source: str, keys: DataFrame, store: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Take all new events from the Parquet files of ``source`` into the tables under ``store``.

    Stops when everything present has been read; the next call continues from the checkpoint. A batch that is
    repeated after a failure, or a new start without the checkpoint, changes nothing. One stream at a time may
    write to a store.
    """
    folder, name = stream_source(spark, source)
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    for option, value in (("maxFilesPerTrigger", max_files_per_trigger), ("pathGlobFilter", name)):
        reader = reader.option(option, value) if value else reader
    after = newest_version(spark, f"{store}/events")

    def take(batch: DataFrame, _: int) -> None:
        lasting_events(batch).write.mode("append").parquet(f"{store}/incoming/after={after}")

    (reader.parquet(folder).writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    store_account_tables(spark, keys, store)


def account_summary(spark: SparkSession, profiles: DataFrame, store: str) -> DataFrame:
    """Each user's roles, own credits, keys and allowed endpoints by the stored tables; 0 where there are none."""
    def counted(table: str, name: str) -> DataFrame:
        return stored_table(spark, f"{store}/{table}").groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    credits = stored_table(spark, f"{store}/credits").where(F.col("owner_type") == "user").select(
        F.col("owner_id").alias("user_id"), "total", "consumed", "remaining")
    keys = stored_table(spark, f"{store}/api_keys")
    endpoints = (keys.select("user_id", F.explode("allowed_endpoints").alias("endpoint")).groupBy("user_id")
                 .agg(F.count_distinct("endpoint").alias("endpoints")))
    found = profiles.select("user_id")
    for table in (counted("organization_roles", "organizations"), counted("project_roles", "projects"), credits,
                  counted("api_keys", "keys"), endpoints):
        found = found.join(table, "user_id", "left")
    return found.na.fill(0).select("user_id", "organizations", "projects", "total", "consumed", "remaining", "keys", "endpoints")


def stream_account_state(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Stream all account events into stored tables and summarise every user from them.

    ``store`` defaults to a new folder in the session's shared one.
    """
    store = store or f"{shared_folder(spark)}/accounts-{uuid.uuid4().hex}"
    follow_account_events(spark, table_path(base, "account_events"), read_table(spark, base, "api_keys"), store, f"{store}/checkpoint")
    return account_summary(spark, read_table(spark, base, "profiles"), store)


# Reference SQL (DuckDB, tables as views under their names), used as a test.
ACCOUNT_SUMMARY_DUCKDB_SQL = f"""
WITH roles AS ({ROLE_TABLES_DUCKDB_SQL}), credits AS ({CREDIT_BALANCES_REPLAY_DUCKDB_SQL}), allowed AS ({KEY_ENDPOINT_REPLAY_DUCKDB_SQL}),
  r AS (SELECT user_id, count(*) FILTER (WHERE scope = 'organization') AS organizations,
               count(*) FILTER (WHERE scope = 'project') AS projects FROM roles GROUP BY user_id),
  k AS (SELECT user_id, count(*) AS keys FROM api_keys GROUP BY user_id),
  e AS (SELECT user_id, count(DISTINCT endpoint) AS endpoints
        FROM (SELECT k.user_id, unnest(a.allowed_endpoints) AS endpoint FROM allowed a JOIN api_keys k USING (key_id)) GROUP BY user_id)
SELECT p.user_id, coalesce(r.organizations, 0) AS organizations, coalesce(r.projects, 0) AS projects, coalesce(c.total, 0) AS total,
       coalesce(c.consumed, 0) AS consumed, coalesce(c.remaining, 0) AS remaining, coalesce(k.keys, 0) AS keys,
       coalesce(e.endpoints, 0) AS endpoints
FROM profiles p LEFT JOIN r USING (user_id) LEFT JOIN (SELECT * FROM credits WHERE owner_type = 'user') c ON c.owner_id = p.user_id
LEFT JOIN k USING (user_id) LEFT JOIN e USING (user_id)
"""
