"""Versioned JSON objects kept as a hash-linked log of JSON patches.

Heads and as-of targets are per-object ``max_by`` aggregates.  The lineage
walk is a fold over each object's changes sorted newest first, evaluated by
``aggregate`` in the JVM.  Replaying patches needs a JSON document model, so
it runs as a vectorised pandas UDF over each object's kept changes; the
helper below only applies one patch list to one document.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapweave.operators.ids import dense_ids
from mapweave.sources.stored import replace_table
from mapweave.sources.tables import read_table

CHANGE_FIELDS = ["change_id", "object_id", "object_type", "version", "change", "hash",
                 "parent_hash", "created_at", "user_id"]


def clean_log(log: DataFrame) -> DataFrame:
    """One row per change_id (stored repeats are exact copies)."""
    return log.dropDuplicates(["change_id"])


def heads(log: DataFrame) -> DataFrame:
    """Each object's head: highest version, ties to the larger change_id."""
    packed = F.struct(*[F.col(c) for c in CHANGE_FIELDS])
    h = log.groupBy("object_id").agg(
        F.max_by(packed, F.struct("version", "change_id")).alias("h"))
    return h.select("object_id", *[F.col(f"h.{c}").alias(f"head_{c}") for c in CHANGE_FIELDS
                                   if c != "object_id"])


def lineage(log: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per object, the kept changes of the hash-or-parent walk, newest first.

    ``targets`` holds (object_id, head_version, head_hash); by default the
    heads.  Walk order is created_at descending, then version descending;
    a change is kept when its hash or parent_hash equals the cursor, which
    then moves to its parent_hash.
    """
    log = clean_log(log)
    targets = targets if targets is not None else heads(log)
    entry = F.struct(
        (-F.unix_micros("created_at")).alias("k1"), (-F.col("version")).alias("k2"),
        "version", "hash", "parent_hash", "created_at", "change", "change_id")
    per_object = (log.join(targets.select("object_id", "head_version", "head_hash"), "object_id")
                  .where(F.col("version") <= F.col("head_version"))
                  .groupBy("object_id", "head_version", "head_hash")
                  .agg(F.array_sort(F.collect_list(entry)).alias("changes")))
    empty = F.array().cast(T.ArrayType(per_object.schema["changes"].dataType.elementType))
    init = F.struct(F.col("head_hash").alias("cursor"), empty.alias("kept"))

    def step(acc: Column, c: Column) -> Column:
        hit = F.coalesce((c["hash"] == acc["cursor"]) | (c["parent_hash"] == acc["cursor"]),
                         F.lit(False))
        return F.when(hit, F.struct(c["parent_hash"].alias("cursor"),
                                    F.array_append(acc["kept"], c).alias("kept"))).otherwise(acc)

    walked = F.aggregate(F.col("changes"), init, step)["kept"]
    return per_object.select("object_id", "head_version", "head_hash", walked.alias("kept"))


def change_lineage(spark: SparkSession, base: str) -> DataFrame:
    """The changes leading to each object's head, newest first, numbered from 0."""
    lin = lineage(read_table(spark, base, "object_changes"))
    out = lin.select("object_id", F.posexplode("kept").alias("step", "c"))
    return out.select("object_id", F.col("step").cast("int"), F.col("c.version").alias("version"),
                      F.col("c.hash").alias("hash"), F.col("c.parent_hash").alias("parent_hash"),
                      F.col("c.created_at").alias("created_at"))


# ---------------------------------------------------------------------------
# JSON patch replay (the document model of the stored procedures)

_MISSING = object()


class PatchFailed(Exception):
    pass


def _tokens(path: str) -> list[str]:
    if path in ("", None):
        return []
    parts = path.split("/")
    return parts[1:] if parts and parts[0] == "" else parts


def _get(doc, toks):
    cur = doc
    for t in toks:
        if isinstance(cur, dict):
            if t not in cur:
                return _MISSING
            cur = cur[t]
        elif isinstance(cur, list):
            if not t.isdigit() or int(t) >= len(cur):
                return _MISSING
            cur = cur[int(t)]
        else:
            return _MISSING
    return cur


def _put(doc, toks, value, must_exist: bool):
    """Set the value at toks; returns the new document (the root may change)."""
    if not toks:
        return value
    parent = _get(doc, toks[:-1])
    last = toks[-1]
    if isinstance(parent, dict):
        if must_exist and last not in parent:
            return doc
        parent[last] = value
    elif isinstance(parent, list):
        if last == "-" and not must_exist:
            parent.append(value)
        elif last.isdigit():
            i = int(last)
            if i < len(parent):
                parent[i] = value
            elif not must_exist:
                parent.append(value)
    return doc


def _delete(doc, toks):
    if not toks:
        return doc
    parent = _get(doc, toks[:-1])
    last = toks[-1]
    if isinstance(parent, dict):
        parent.pop(last, None)
    elif isinstance(parent, list) and last.isdigit() and int(last) < len(parent):
        del parent[int(last)]
    return doc


def apply_patch(doc, ops):
    """Apply one patch list; raises PatchFailed for a failing test.

    Returns ``None`` for good once a copy or move reads a missing path.
    """
    for op in ops if isinstance(ops, list) else []:
        if doc is None:
            return None
        if not isinstance(op, dict):
            continue
        kind = op.get("op")
        toks = _tokens(op.get("path"))
        if kind == "add":
            doc = _put(doc, toks, op.get("value"), must_exist=False)
        elif kind == "replace":
            if _get(doc, toks) is not _MISSING:
                doc = _put(doc, toks, op.get("value"), must_exist=True)
        elif kind == "remove":
            doc = _delete(doc, toks)
        elif kind in ("copy", "move"):
            src = _tokens(op.get("from"))
            value = _get(doc, src)
            if value is _MISSING:
                return None
            value = json.loads(json.dumps(value))
            if kind == "move":
                doc = _delete(doc, src)
            doc = _put(doc, toks, value, must_exist=False)
        elif kind == "test":
            found = _get(doc, toks)
            if found is not _MISSING and found != op.get("value"):
                raise PatchFailed()
    return doc


def _slug_text(text: str) -> str:
    import re
    return re.sub(r"[^a-zA-Z0-9]+", "-", text).lower()


def slug_of(doc, object_type: str | None, object_id: str | None) -> str:
    if isinstance(doc, dict):
        meta = doc.get("meta")
        if isinstance(meta, dict) and meta.get("slug") is not None:
            return str(meta["slug"])
        if doc.get("name") is not None:
            return _slug_text(str(doc["name"]))
    return f"{_slug_text(object_type or '')}-{(object_id or '').lower()}"


REPLAY_T = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("slugs", T.ArrayType(T.StringType())),
])


@F.pandas_udf(REPLAY_T)
def replay(changes: pd.Series, object_type: pd.Series, object_id: pd.Series) -> pd.DataFrame:
    """Replay each object's kept patch texts (ascending version) from {}."""
    snaps, fails, slugs = [], [], []
    for patches, otype, oid in zip(changes, object_type, object_id):
        doc: object = {}
        failed = False
        steps = []
        for text in (patches if patches is not None else []):
            try:
                ops = json.loads(text)
            except (TypeError, ValueError):
                ops = []
            try:
                doc = apply_patch(doc, ops)
            except PatchFailed:
                failed, doc = True, None
            steps.append(slug_of(doc, otype, oid))
            if failed:
                break
        snaps.append(None if failed or doc is None else json.dumps(doc, separators=(",", ":")))
        fails.append(failed)
        slugs.append(steps)
    return pd.DataFrame({"snapshot": snaps, "failed": fails, "slugs": slugs})


def replayed(log: DataFrame) -> DataFrame:
    """Lineage per object with the replay result; kept changes in ascending version."""
    lin = lineage(log)
    types = clean_log(log).groupBy("object_id").agg(F.first("object_type").alias("object_type"))
    asc = F.array_sort(F.transform("kept", lambda c: F.struct(
        c["version"].alias("v"), c["created_at"].alias("created_at"), c["change"].alias("change"))))
    t = lin.join(types, "object_id", "left").select(
        "object_id", "object_type", "head_version", "head_hash", asc.alias("steps"))
    r = replay(F.transform("steps", lambda s: s["change"]), F.col("object_type"), F.col("object_id"))
    return t.withColumn("r", r)


def object_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The current JSON document of every object, replayed from its lineage."""
    t = replayed(read_table(spark, base, "object_changes"))
    return t.select("object_id", F.col("head_version").alias("version"), "head_hash",
                    F.col("r.failed").alias("failed"), F.col("r.snapshot").alias("snapshot"))


def slug_history(spark: SparkSession, base: str) -> DataFrame:
    """A redirect row whenever an object's slug changes between kept changes."""
    t = replayed(read_table(spark, base, "object_changes"))
    slugs = F.col("r.slugs")
    idx = F.sequence(F.lit(1), F.greatest(F.size(slugs) - 1, F.lit(1)))
    changed = F.filter(idx, lambda i: (i < F.size(slugs)) & (slugs[i] != slugs[i - 1]))
    rows = t.select("object_id", "steps", slugs.alias("slugs"), F.explode(changed).alias("i"))
    return rows.select("object_id", F.col("steps")[F.col("i")]["v"].alias("version"),
                       F.col("slugs")[F.col("i") - 1].alias("old_slug"),
                       F.col("slugs")[F.col("i")].alias("new_slug"),
                       F.col("steps")[F.col("i")]["created_at"].alias("created_at"))


def slug_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Meta slugs set in the current documents of more than one object."""
    t = replayed(read_table(spark, base, "object_changes"))
    cur = t.select("object_id", F.get_json_object("r.snapshot", "$.meta.slug").alias("slug")) \
        .where(F.col("slug").isNotNull())
    return (cur.groupBy("slug").agg(F.array_sort(F.collect_set("object_id")).alias("object_ids"))
            .where(F.size("object_ids") > 1))


# ---------------------------------------------------------------------------
# Appends and restores

# The batch appended to every object: tag it reviewed, then rename it.
REVIEW_BATCH = ['[{"op": "add", "path": "/tags/0", "value": "reviewed"}]',
                '[{"op": "replace", "path": "/name", "value": "Final"}]']


def append_to_heads(head_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Chain a batch of changes onto each head: version + 1, md5(change ‖ parent hash).

    ``batch`` holds (object_id, seq, change); ``head_df`` (object_id,
    head_version, head_hash).  The fold over each object's batch runs in the JVM.
    """
    per_object = batch.groupBy("object_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "change"))).alias("batch"))
    t = per_object.join(head_df.select("object_id", "head_version", "head_hash"), "object_id")
    row_t = "struct<version:int,change:string,hash:string,parent_hash:string>"
    init = F.struct(F.col("head_version").alias("v"), F.coalesce("head_hash", F.lit("")).alias("h"),
                    F.array().cast(f"array<{row_t}>").alias("rows"))

    def step(acc, c):
        h = F.md5(F.concat(c["change"], acc["h"]))
        row = F.struct((acc["v"] + 1).cast("int").alias("version"), c["change"].alias("change"),
                       h.alias("hash"), acc["h"].alias("parent_hash"))
        return F.struct((acc["v"] + 1).alias("v"), h.alias("h"), F.array_append(acc["rows"], row).alias("rows"))

    out = t.select("object_id", F.explode(F.aggregate("batch", init, step)["rows"]).alias("r"))
    return out.select("object_id", "r.version", "r.change", "r.hash", "r.parent_hash")


def append_changes(spark: SparkSession, base: str, batch: list[str] | None = None) -> DataFrame:
    """Append the same batch of patches to every object, chaining hashes from its head."""
    log = clean_log(read_table(spark, base, "object_changes"))
    h = heads(log)
    texts = batch or REVIEW_BATCH
    seqs = F.array(*[F.struct(F.lit(i).alias("seq"), F.lit(t).alias("change")) for i, t in enumerate(texts)])
    b = h.select("object_id", F.explode(seqs).alias("b")).select("object_id", "b.seq", "b.change")
    return append_to_heads(h, b)


def extended_log(log: DataFrame, added: DataFrame) -> DataFrame:
    """The log with new rows, whose change ids follow the largest one of the log.

    ``added`` holds ``(object_id, version, change, hash, parent_hash)`` and may name when a change was made.
    """
    last = log.agg(F.max("change_id")).first()[0] or 0
    made = F.col("created_at") if "created_at" in added.columns else F.current_timestamp()
    numbered = dense_ids(added.withColumn("created_at", made), [F.col("object_id"), F.col("version")], "place")
    rows = numbered.select((F.col("place") + last).alias("change_id"), "object_id",
                           F.lit(None).cast("string").alias("object_type"), "version", "change",
                           "hash", "parent_hash", "created_at", F.lit(None).cast("string").alias("user_id"))
    return log.select(*CHANGE_FIELDS).unionByName(rows)


def write_appended(spark: SparkSession, log: DataFrame, appended: DataFrame, out_path: str) -> None:
    """Store the log with the appended rows in a new folder; the new heads follow from it."""
    extended_log(log, appended).write.parquet(out_path)


def restore_as_of(spark: SparkSession, base: str, as_of: str = "2025-02-15 00:00:00",
                  restored_at: str = "2025-04-01 00:00:00") -> DataFrame:
    """Point each head at its last change at or before ``as_of`` and log a copy."""
    log = clean_log(read_table(spark, base, "object_changes"))
    h = heads(log).select("object_id", "head_version")
    packed = F.struct("version", "hash", "parent_hash", "change")
    targets = (log.where(F.col("created_at") <= F.lit(as_of).cast("timestamp"))
               .groupBy("object_id")
               .agg(F.max_by(packed, F.struct("created_at", "version")).alias("t")))
    out = targets.join(h, "object_id")
    return out.select("object_id", F.col("t.version").alias("head_version"),
                      F.col("t.hash").alias("head_hash"),
                      (F.col("head_version") + 1).cast("int").alias("log_version"),
                      F.col("t.hash").alias("log_hash"), F.col("t.parent_hash").alias("log_parent_hash"),
                      F.col("t.change").alias("change"),
                      F.lit(restored_at).cast("timestamp").alias("created_at"))


def store_restore(spark: SparkSession, base: str, store: str, as_of: str = "2025-02-15 00:00:00",
                  restored_at: str = "2025-04-01 00:00:00") -> DataFrame:
    """Write the heads and the change log as they are after a restore, and return the heads.

    The tables under ``store`` are ``heads``, with the version and hash that each object now stands at, and
    ``log``. An object without a change at or before ``as_of`` keeps its head. If the log already holds the
    copies that this restore made, as after an earlier run over its own output, they are not added again.
    """
    log = clean_log(read_table(spark, base, "object_changes"))
    restored = restore_as_of(spark, base, as_of, restored_at)
    kept = heads(log).join(restored, "object_id", "left_anti").select("object_id", "head_version", "head_hash")
    copies = restored.select("object_id", F.col("log_version").alias("version"), F.col("log_hash").alias("hash"),
                             F.col("log_parent_hash").alias("parent_hash"), "change", "created_at")
    made_before = log.select("object_id", "hash", "created_at")
    replace_table(extended_log(log, copies.join(made_before, ["object_id", "hash", "created_at"], "left_anti")), f"{store}/log")
    return replace_table(kept.unionByName(restored.select(kept.columns)), f"{store}/heads")


def objects_without_restore_point(spark: SparkSession, base: str,
                                  as_of: str = "2025-02-15 00:00:00") -> DataFrame:
    log = clean_log(read_table(spark, base, "object_changes"))
    before = log.where(F.col("created_at") <= F.lit(as_of).cast("timestamp")).select("object_id")
    return log.select("object_id").distinct().join(before, "object_id", "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names), used as tests.

_HEADS_SQL = """WITH log AS (SELECT * FROM object_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY created_at) = 1),
  h AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY version DESC, change_id DESC) = 1)"""

REVIEW_BATCH_APPEND_DUCKDB_SQL = _HEADS_SQL + """,
  c1 AS (SELECT object_id, CAST(version + 1 AS INTEGER) AS version,
                '[{"op": "add", "path": "/tags/0", "value": "reviewed"}]' AS change, coalesce(hash, '') AS parent_hash FROM h),
  c1h AS (SELECT *, md5(change || parent_hash) AS hash FROM c1),
  c2 AS (SELECT object_id, CAST(version + 1 AS INTEGER) AS version,
                '[{"op": "replace", "path": "/name", "value": "Final"}]' AS change, hash AS parent_hash FROM c1h)
SELECT object_id, version, change, hash, parent_hash FROM c1h
UNION ALL SELECT object_id, version, change, md5(change || parent_hash), parent_hash FROM c2
"""

RESTORE_POINTS_DUCKDB_SQL = _HEADS_SQL + """,
  t AS (SELECT * FROM log WHERE created_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY created_at DESC, version DESC) = 1)
SELECT t.object_id, t.version AS head_version, t.hash AS head_hash, CAST(h.version + 1 AS INTEGER) AS log_version,
       t.hash AS log_hash, t.parent_hash AS log_parent_hash, t.change, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS created_at
FROM t JOIN h ON h.object_id = t.object_id
"""
