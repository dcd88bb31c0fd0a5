"""Jobs that store tables: what they write is read back, and a rerun changes nothing."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from mapweave.plans import accounts, places, regions, versions
from mapweave.sources.stored import stored_table
from tests.conftest import data_root

UPLOADS = "upload_id long, project_id long, file_type string, body string"
EVENTS = ("event_id long, event_type string, created_at timestamp, organization_id string, project_id long, user_id string, "
          "role string, heir_id string")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_appended_changes_move_every_head(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.001")
    log = versions.clean_log(spark.read.parquet(f"{base}/object_changes.parquet"))
    appended = versions.append_changes(spark, base)
    versions.write_appended(spark, log, appended, f"{scratch_dir}/log")
    stored = versions.clean_log(spark.read.parquet(f"{scratch_dir}/log"))
    assert stored.count() == log.count() + appended.count()
    last = appended.groupBy("object_id").agg(F.max("version").alias("version"), F.max_by("hash", "version").alias("hash"))
    heads = versions.heads(stored).select("object_id", F.col("head_version").alias("version"), F.col("head_hash").alias("hash"))
    assert rows(heads) == rows(last)


def test_a_restore_moves_heads_and_logs_copies_once(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.001")
    log = versions.clean_log(spark.read.parquet(f"{base}/object_changes.parquet"))
    restored = versions.restore_as_of(spark, base)
    heads = versions.store_restore(spark, base, f"{scratch_dir}/one")
    assert heads.count() == log.select("object_id").distinct().count()
    moved = heads.join(restored.select("object_id"), "object_id", "left_semi")
    assert rows(moved) == rows(restored.select("object_id", "head_version", "head_hash")) != []
    grown = stored_table(spark, f"{scratch_dir}/one/log")
    assert grown.count() == log.count() + restored.count()
    # A run over its own output finds its copies in the log.
    grown.write.parquet(f"{scratch_dir}/next/object_changes.parquet")
    versions.store_restore(spark, f"{scratch_dir}/next", f"{scratch_dir}/two")
    assert stored_table(spark, f"{scratch_dir}/two/log").count() == grown.count()


def test_leavers_without_projects_lose_their_roles(spark):
    # Made-up events for the test.
    at = "2025-01-0"
    events = spark.createDataFrame([(1, "org_role_set", at + "1", "o", None, "u", "member", None), (2, "org_role_set", at + "1", "p", None, "u", "member", None),
                                    (3, "org_role_set", at + "1", "o", None, "v", "admin", None), (4, "member_leave", at + "2", "o", None, "u", None, None)],
                                   EVENTS.replace("timestamp", "string")).withColumn("created_at", F.col("created_at").cast("timestamp"))
    projects = spark.createDataFrame([(1, "v")], "project_id long, user_id string")
    moves = spark.createDataFrame([], "project_id long, organization_id string, leaver_id string, new_owner_id string")
    _, _, roles = accounts.apply_reassignment(projects, accounts.project_roles(events, False), accounts.org_roles(events, False), moves,
                                              accounts.leaving_members(events))
    assert {(row["organization_id"], row["user_id"]) for row in roles.collect()} == {("p", "u"), ("o", "v")}


def test_each_export_file_is_one_document(spark, scratch_dir):
    features = places.export_places_geojson(spark, os.path.join(data_root(), "sf0.01"))
    places.write_feature_collections(features, f"{scratch_dir}/out", rows_per_file=100)
    documents = [json.load(open(path, encoding="utf-8")) for path in glob.glob(f"{scratch_dir}/out/part-*")]
    assert len(documents) > 5
    assert sum(len(document["features"]) for document in documents) == features.count()


def test_pivot_with_labels_in_both_cases_can_be_stored(spark, scratch_dir):
    before = spark.conf.get("spark.sql.caseSensitive")
    try:
        table = regions.pivot_places_per_region(spark, os.path.join(data_root(), "sf0.01"))
        table.write.parquet(f"{scratch_dir}/pivot")
        assert spark.read.parquet(f"{scratch_dir}/pivot").columns == table.columns
        assert {"FOOD", "food"} <= set(table.columns)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
