"""Hand-computed cases for scores, tiers, grants, ids, patches, hash chains and plans."""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapweave.operators import ids
from mapweave.plans import accounts, places, versions
from tests.conftest import data_root


def test_dense_ids_are_one_to_n(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003)
    out = ids.dense_ids(df, [F.col("k"), F.col("id")], "gid", partitions=7).collect()
    by_k = sorted(out, key=lambda r: (r["k"], r["id"]))
    assert [r["gid"] for r in by_k] == list(range(1, 5001))


def _events(spark, rows):
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("event_id", T.LongType()), ("event_type", T.StringType()), ("created_at", T.TimestampType()),
        ("actor_id", T.StringType()), ("organization_id", T.StringType()), ("project_id", T.LongType()),
        ("user_id", T.StringType()), ("key_id", T.LongType()), ("role", T.StringType()),
        ("level", T.StringType()), ("permission", T.StringType()), ("is_granted", T.BooleanType()),
        ("amount", T.DoubleType()), ("endpoint", T.StringType()), ("heir_id", T.StringType())]])
    return spark.createDataFrame(rows, schema)


def test_role_denial_versus_organisation_grant(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    ev = [(1, "project_role_set", t, "a", "o1", 10, "u1", None, "Editor", None, None, None, None, None, None),
          (2, "grant_set", t, "a", "o1", None, None, None, "editor", "role", "project.read", False, None, None, None),
          (3, "grant_set", t, "a", "o1", None, None, None, None, "organization", "project.read", True, None, None, None),
          (3, "grant_set", t, "a", "o1", None, None, None, None, "organization", "project.read", True, None, None, None)]
    base = tmp_path / "t"
    base.mkdir()
    _events(spark, ev).write.parquet(str(base / "account_events.parquet"))
    spark.createDataFrame([(10, "t", "u0", "o1", "private", None, None, None, None)],
                          "project_id long, title string, user_id string, organization_id string, visibility string,"
                          " created_at timestamp, updated_at timestamp, saved_by string, document string") \
        .write.parquet(str(base / "projects.parquet"))
    perm = {r["permission"]: (r["is_granted"], r["source_level"])
            for r in accounts.project_permissions(spark, str(base)).collect()}
    audit = {r["permission"]: r["allowed"] for r in accounts.access_audit(spark, str(base)).collect()}
    assert perm["project.read"] == (False, "role")
    assert audit["project.read"] is True
    assert perm["billing.view"] == (False, None)


def test_patch_semantics():
    assert versions.apply_patch({"a": [1, 2]}, [{"op": "add", "path": "/a/0", "value": 9}]) == {"a": [9, 2]}
    assert versions.apply_patch({"a": [1]}, [{"op": "add", "path": "/a/5", "value": 3}]) == {"a": [1, 3]}
    assert versions.apply_patch({}, [{"op": "replace", "path": "/x", "value": 1}]) == {}
    assert versions.apply_patch({}, [{"op": "add", "path": "/m/k", "value": 1}]) == {}
    assert versions.apply_patch({"a": 1}, [{"op": "move", "from": "/a", "path": "/b"}]) == {"b": 1}
    assert versions.apply_patch({"a": 1}, [{"op": "copy", "from": "/zz", "path": "/b"}]) is None
    assert versions.apply_patch({"a": 1}, [{"op": "test", "path": "/missing", "value": 3}]) == {"a": 1}
    with pytest.raises(versions.PatchFailed):
        versions.apply_patch({"a": 1}, [{"op": "test", "path": "/a", "value": 2}])


def test_appended_hash_chain(spark):
    base = os.path.join(data_root(), "sf0.001")
    rows = versions.append_changes(spark, base).collect()
    heads = {r["object_id"]: r for r in versions.heads(versions.clean_log(
        spark.read.parquet(os.path.join(base, "object_changes.parquet")))).collect()}
    by_obj = {}
    for r in rows:
        by_obj.setdefault(r["object_id"], []).append(r)
    for oid, rs in by_obj.items():
        rs.sort(key=lambda r: r["version"])
        prev = heads[oid]["head_hash"] or ""
        assert rs[0]["version"] == heads[oid]["head_version"] + 1
        for r in rs:
            assert r["parent_hash"] == prev
            assert r["hash"] == hashlib.md5((r["change"] + prev).encode("utf-8")).hexdigest()
            prev = r["hash"]


def test_stored_hashes_follow_the_chain_rule(spark):
    base = os.path.join(data_root(), "sf0.01")
    for r in spark.read.parquet(os.path.join(base, "object_changes.parquet")).limit(50).collect():
        assert r["hash"] == hashlib.md5((r["change"] + (r["parent_hash"] or "")).encode("utf-8")).hexdigest()


def test_snapshots_replay_kept_lineage(spark):
    base = os.path.join(data_root(), "sf0.01")
    snaps = {r["object_id"]: r for r in versions.object_snapshots(spark, base).collect()}
    lineage = {}
    for r in versions.change_lineage(spark, base).collect():
        lineage.setdefault(r["object_id"], []).append(r)
    log = {r["hash"]: r["change"] for r in spark.read.parquet(os.path.join(base, "object_changes.parquet")).collect()}
    for oid, steps in list(lineage.items())[:30]:
        doc, failed = {}, False
        for s in sorted(steps, key=lambda s: s["version"]):
            try:
                doc = versions.apply_patch(doc, json.loads(log[s["hash"]]))
            except versions.PatchFailed:
                failed, doc = True, None
                break
        assert snaps[oid]["failed"] == failed
        if not failed and doc is not None:
            assert json.loads(snaps[oid]["snapshot"]) == doc


def test_current_places_is_latest_per_place(spark):
    base = os.path.join(data_root(), "odd")
    cur = places.load_current_places(spark, base)
    raw = spark.read.parquet(os.path.join(base, "places.parquet"))
    latest = raw.groupBy("place_id").agg(F.max("updated_at").alias("m"))
    assert cur.count() == raw.select("place_id").distinct().count()
    assert cur.join(latest, "place_id").where(F.col("updated_at") != F.col("m")).count() == 0


def test_spatial_join_plan_has_no_cartesian_product(spark):
    base = os.path.join(data_root(), "sf0.01")
    plan = places.district_market_score(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_current_places_upsert_is_idempotent(spark, scratch_dir):
    base = os.path.join(data_root(), "odd")
    raw = spark.read.parquet(os.path.join(base, "places.parquet"))
    first = places.upsert_current_places(spark, raw, os.path.join(scratch_dir, "none"), os.path.join(scratch_dir, "v1"))
    again = places.upsert_current_places(spark, raw, os.path.join(scratch_dir, "v1"), os.path.join(scratch_dir, "v2"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    older = raw.withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 400 DAYS"))
    third = places.upsert_current_places(spark, older, os.path.join(scratch_dir, "v2"), os.path.join(scratch_dir, "v3"))
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, first.collect()))


def test_boundaries_of_all_states_are_selected_by_default(spark, scratch_dir):
    from mapweave.plans import regions
    rows = [(f"{level[0]}{i}", level, state, None) for level in ("DISTRICT", "TEHSIL") for i, state in enumerate(["Asta", "Bore", None])]
    frame = spark.createDataFrame(rows, "region_id string, level string, state_name string, district_name string")
    for column in ("name", "code", "boundary"):
        frame = frame.withColumn(column, F.lit("x"))
    frame.write.parquet(f"{scratch_dir}/boundaries.parquet")
    found = {r["region_id"] for r in regions.boundary_selection(spark, scratch_dir).collect()}
    assert found == {"T0", "T1"}
    chosen = regions.boundary_selection(spark, scratch_dir, "district", states=["bore "]).collect()
    assert [r["region_id"] for r in chosen] == ["D1"]


def test_connected_components_on_a_long_chain(spark):
    from mapweave.operators.components import connected_components
    # A chain 0-1-...-199, a triangle 500-501-502, and a lone node 900.
    edges = [(i, i + 1) for i in range(199)] + [(500, 501), (501, 502), (502, 500), (900, 900), (900, None)]
    e = spark.createDataFrame(edges, "a long, b long")
    out = {r["id"]: r["label"] for r in connected_components(e).collect()}
    assert all(out[i] == 0 for i in range(200))
    assert out[500] == out[501] == out[502] == 500
    assert out[900] == 900


@pytest.mark.parametrize("job", [
    "regions.reverse_geocode_places", "regions.aggregate_places_per_region", "regions.pivot_places_per_region",
    "regions.spatial_join_intersects", "regions.nearest_other_place", "overlays.spatial_join_touches",
    "overlays.overlay_difference", "overlays.demographics_by_area", "usage.hourly_hits", "accounts.project_permissions",
    "places.weighted_place_score", "grids.grid_square"])
def test_plans_have_no_cartesian_product(spark, job):
    import importlib
    module, name = job.split(".")
    fn = getattr(importlib.import_module(f"mapweave.plans.{module}"), name)
    df = fn(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_hot_key_is_combined_before_the_shuffle(spark):
    import datetime as dt
    from mapweave.operators.layers import latest_by_key
    t0 = dt.datetime(2025, 1, 1)
    # One key holds a third of the rows, with a later observation among them.
    rows = [("hot", t0 + dt.timedelta(minutes=i % 50), float(i % 50)) for i in range(3000)]
    rows += [(f"k{i}", t0 + dt.timedelta(minutes=i % 7), float(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "place_id string, updated_at timestamp, rating double").repartition(8)
    out = latest_by_key(df, "place_id", "updated_at")
    plan = out._jdf.queryExecution().executedPlan().toString()
    aggregates = plan.count("SortAggregate") + plan.count("HashAggregate") + plan.count("ObjectHashAggregate")
    assert aggregates >= 2 and "Exchange" in plan
    got = {r["place_id"]: r for r in out.collect()}
    assert got["hot"]["rating"] == 49.0 and got["hot"]["updated_at"] == t0 + dt.timedelta(minutes=49)
    assert len(got) == 6001
