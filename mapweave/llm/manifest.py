"""A Merkle manifest of a dataset: one root digest that vouches for every record.

The records of each source form a tree in which every three neighbours have one parent, and the
sources' roots form another tree above them. Levels are built and stored some at a time: a row for each
node at the foot of a stretch names the node at its head and holds the digests beside the way up to it. To
prove a record, a recursive query climbs from its row to the root, a stretch in each step, and folds its
digest with those beside it, so a changed record leads to another root.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapweave.llm.common import stored
from mapweave.operators.ids import dense_ids

FAN = 3
BLOCK = FAN**6
"""Records that look up one row of a node together; a node above more of them has several equal rows."""

TOP = -1
"""The tree of the sources' roots; a source's own tree has its place among the sources as number."""

LEVELS = 6
"""Levels of a stretch. A task takes the ``FAN ** LEVELS`` nodes below a node together."""

TASK_NODES = 50_000
"""Nodes that a task builds a stretch from at once, about."""

LINKS = ("tree long, level long, position long, parent_tree long, parent_level long, parent_position long, size long, first long, "
         "last long, digest binary, way array<struct<before: binary, after: binary>>, subroot binary")
"""A node (its tree, level and place there), the node that its way leads to, the number of nodes on its level
of the tree, the first and last record under it, its digest, the digests before and after the way on each
level, and its digest once more if it is a source's root."""

COLUMNS = ("tree", "level", "position", "parent_tree", "parent_level", "parent_position", "size", "first", "last", "digest", "way", "subroot")

FOLD = "unhex(sha2(lower(concat(hex(beside.before), hex(made), hex(beside.after))), 256))"
BESIDE = "aggregate({0}.way, x'', (made, beside) -> concat(made, beside.before, beside.after))"

CLIMB_SQL = f"""
WITH RECURSIVE climb (place, block, step, tree, level, position, folded, beside, subroot) AS (
    SELECT r.place, r.place DIV {{block}}, 0, l.parent_tree, l.parent_level, l.parent_position,
           aggregate(l.way, r.found, (made, beside) -> {FOLD}), {BESIDE.format("l")}, l.subroot
    FROM {{records}} r JOIN {{leaves}} l ON r.place = l.first
    UNION ALL
    SELECT c.place, c.block, c.step + 1, n.parent_tree, n.parent_level, n.parent_position,
           aggregate(n.way, c.folded, (made, beside) -> {FOLD}), {BESIDE.format("n")}, n.subroot
    FROM climb c JOIN {{inner_nodes}} n
      ON c.block = n.block AND c.tree = n.tree AND c.level = n.level AND c.position = n.position
)
SELECT * FROM climb LIMIT ALL
"""


def record_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of the values in order, each as its length in bytes, a colon and the value; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def _spread(nodes: DataFrame) -> DataFrame:
    """One row for each block of records under a node, so that no key is looked up by more than a block."""
    return nodes.withColumn("block", F.explode(F.sequence(F.expr(f"first DIV {BLOCK}"), F.expr(f"last DIV {BLOCK}"))))


def _grown(nodes: pa.Table, top: bool) -> pa.Table:
    """A stretch of levels: the given nodes with their ways up, then the nodes that these lead to.

    ``nodes`` are whole groups of those that meet at the head of the stretch. The nodes of the top tree are
    the other trees' roots, placed by tree.
    """
    feet = nodes.sort_by([("tree", "ascending"), ("position", "ascending")]).to_pylist()
    rows = [row | {"feet": [row], "tree": TOP, "level": 0, "position": row["tree"]} if top and row["tree"] != TOP else row | {"feet": [row]}
            for row in feet]
    for row in feet:
        row["way"], row["subroot"] = [], row["digest"] if top and row["tree"] != TOP else None
    for _ in range(LEVELS):
        runs: dict[tuple[int, int], list[dict]] = {}
        for row in rows:
            runs.setdefault((row["tree"], row["position"] // FAN), []).append(row)
        rows = []
        for (tree, run), members in runs.items():
            if members[0]["size"] == 1:
                rows += members
                continue
            digests = [row["digest"] for row in members]
            for at, row in enumerate(members):
                beside = {"before": b"".join(digests[:at]), "after": b"".join(digests[at + 1:])}
                for foot in row["feet"]:
                    foot["way"].append(beside)
            rows.append({"tree": tree, "level": members[0]["level"] + 1, "position": run, "size": -(-members[0]["size"] // FAN),
                         "first": members[0]["first"], "last": members[-1]["last"], "feet": [foot for row in members for foot in row["feet"]],
                         "digest": hashlib.sha256("".join(map(bytes.hex, digests)).encode()).digest()})
    for row in rows:
        for foot in row["feet"]:
            foot |= {f"parent_{name}": row[name] for name in ("tree", "level", "position")}
    beside = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    kinds = {"digest": pa.binary(), "way": beside, "subroot": pa.binary()}
    return pa.Table.from_pylist(feet + rows, pa.schema([(name, kinds.get(name, pa.int64())) for name in COLUMNS]))


def _built(nodes: DataFrame, top: bool) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the leaves of trees: tables of the nodes at the foot of each stretch, and the trees' roots."""
    links, roots = [], nodes.where(F.col("size") == 1)
    largest, count = nodes.agg(F.max("size"), F.count(F.lit(1))).first()
    place = F.col("tree") if top else F.col("position")
    while (largest or 0) > 1:
        task = F.pmod(F.xxhash64(F.lit(TOP) if top else F.col("tree"), F.floor(place / FAN**LEVELS)), F.lit(-(-count // TASK_NODES)))
        grown = stored(nodes.where(F.col("size") > 1).groupBy(task).applyInArrow(lambda table: _grown(table, top), LINKS), "manifest-levels")
        links.append(grown.where(F.col("parent_tree").isNotNull()))
        nodes = grown.where(F.col("parent_tree").isNull()).select(nodes.columns)
        roots = roots.unionByName(nodes.where(F.col("size") == 1))
        largest, count, place = -(-largest // FAN**LEVELS), -(-count // FAN), F.col("position")
    return links, roots


def verified_records(records: DataFrame) -> DataFrame:
    """Prove every record against the manifest of all of them.

    ``records`` holds ``doc_id, source, leaf, found``: ``leaf`` is the digest with which a record enters
    the manifest, ``found`` that of the record as it is now. The result has ``doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified``: the source's root, the root of all, a digest of the digests
    beside the record's way up, the root that ``found`` leads to, and whether it is the right one.

    Records without a source form one of their own, which comes first, as do records without an id in
    their source. Repeated rows are separate records. An empty table has an empty result.
    """
    binary = [F.unhex(name).alias(name) for name in ("leaf", "found")]
    known = stored(records.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), *binary), "manifest-records")
    in_order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("found")]
    placed = stored(dense_ids(known, in_order, "place").withColumn("place", F.col("place") - 1), "manifest-places")
    sources = placed.groupBy("source").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    sources = stored(dense_ids(sources, [F.col("source").asc_nulls_first()], "tree").withColumn("tree", F.col("tree") - 1),
                     "manifest-sources")
    of_source = _spread(sources).select(F.col("source").alias("own"), "tree", "first", "last", "block")
    located = placed.join(of_source, (F.expr(f"place DIV {BLOCK}") == F.col("block")) & F.col("source").eqNullSafe(F.col("own")))
    leaves = located.select(
        "tree", F.lit(0).cast("long").alias("level"), (F.col("place") - F.col("first")).alias("position"),
        (F.col("last") - F.col("first") + 1).alias("size"), F.col("place").alias("first"), F.col("place").alias("last"), F.col("leaf").alias("digest"))

    below, subroots = _built(stored(leaves, "manifest-leaves"), top=False)
    subroots = stored(subroots, "manifest-subroots")
    above, root = _built(subroots.withColumn("size", F.lit(subroots.count()).cast("long")), top=True)
    root = F.lit(next((bytes(row["digest"]) for row in root.select("digest").take(1)), None)).cast("binary")

    proofs = placed.select(F.col("place").alias("of"), F.lit(None).cast("binary").alias("subroot"), F.lit(b"").alias("proof"),
                           F.col("found").alias("folded"))
    if below or above:
        nodes = stored(reduce(DataFrame.unionByName, below + above), "manifest-nodes")
        is_leaf = F.col("level") == 0
        steps = records.sparkSession.sql(CLIMB_SQL, block=BLOCK, records=placed, leaves=nodes.where(is_leaf),
                                         inner_nodes=_spread(nodes.where(~is_leaf)))
        beside = F.array_sort(F.collect_list(F.struct("step", "beside")))
        proofs = steps.groupBy(F.col("place").alias("of")).agg(
            F.max("subroot").alias("subroot"),
            F.aggregate(beside, F.lit(b""), lambda made, step: F.concat(made, step["beside"])).alias("proof"),
            F.max_by("folded", "step").alias("folded"))
    hexed = lambda column: F.lower(F.hex(column))
    return placed.join(proofs, F.col("place") == F.col("of")).select(
        "doc_id", hexed("leaf").alias("leaf"), hexed(F.coalesce("subroot", root)).alias("subroot"), hexed(root).alias("root"),
        F.sha2(hexed("proof"), 256).alias("proof_sha256"), hexed("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"))
