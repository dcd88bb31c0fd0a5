"""Near-duplicate documents by word shingles.

Documents with equal shingle sets are collapsed first. The others get a one-permutation MinHash: one
hash of each shingle, the smallest in each of 256 bins, and empty bins filled from bins that a fixed
random walk of the empty bin reaches first (optimal densification). Bands of the signature are the
keys of buckets, and every member of a bucket is joined to its smallest one only, so a bucket of any
size gives fewer candidate edges than it has members. Within each group that these edges connect, the
full shingle sets are compared, so links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import mixed, range_hashes, stored, text_slices
from mapweave.operators.components import connected_components
from mapweave.sources.tables import read_table

BINS = 256
SLICE = 1 << 20

PLACES = np.random.default_rng(5).integers(0, 2**64, 64, np.uint64) | np.uint64(1)
BLANK = np.isin(np.arange(256), [0x20, *range(9, 14)])


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    Words are runs of bytes between blanks, with A-Z in lower case. A text with fewer words than a
    shingle has its whole sequence as one. All words are hashed at once.
    """
    parts = [text.encode().lower() for text in texts]
    data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
    blank = BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = range_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(part) + 1 for part in parts)])).tolist()
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(min(words, len(hashes))):
        runs[:len(hashes) - i] += hashes[i:] * PLACES[i + 1]
    runs, sets = mixed(runs), []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(runs[first:last - words + 1]))
        else:
            own = hashes[first:last] * PLACES[1:last - first + 1]
            sets.append(mixed(own.sum(keepdims=True) + np.uint64(last - first)) if len(own) else own)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS values for each non-empty set, by one permutation with optimal densification."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
    rows = np.array([own[np.minimum(np.searchsorted(own, edges), len(own) - 1)] for own in sets]).reshape(-1, BINS)
    columns = np.arange(BINS)
    filled = (rows >> np.uint64(56)) == columns.astype(np.uint64)
    source = np.where(filled, columns, -1)
    open_rows, attempt = np.flatnonzero(~filled.all(axis=1)), 0
    while len(open_rows):
        attempt += 1
        step = (mixed(columns.astype(np.uint64) + np.uint64(BINS * attempt)) & np.uint64(BINS - 1)).astype(np.int64)
        own = source[open_rows]
        own = np.where((own < 0) & filled[open_rows][:, step], step, own)
        source[open_rows] = own
        open_rows = open_rows[(own < 0).any(axis=1)]
    return np.take_along_axis(rows, source, axis=1)


def rows_per_band(similarity: float, miss: float = 1e-4) -> int:
    """The longest bands that lose a pair of this similarity with a chance below ``miss``."""
    return max([r for r in range(1, 33) if (1 - similarity**r) ** (BINS // r) < miss], default=1)


def sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)`` of every document.

    ``set_key`` is a 128-bit digest of the shingle set. ``bands`` are the bucket keys; sets so small that
    one other shingle makes them too different need none.
    """
    width = rows_per_band(percent / 100)
    bands = BINS // width
    least = -(-percent // (100 - percent)) if percent < 100 else 2**62

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            sets = shingle_sets([text or "" for text in batch.column("text").to_pylist()], words)
            large = [i for i, own in enumerate(sets) if len(own) >= least]
            keys: list = [[]] * len(sets)
            for some in (large[i:i + 2048] for i in range(0, len(large), 2048)):
                rows = signatures([sets[i] for i in some])[:, :bands * width].reshape(len(some), bands, width)
                hashed = mixed((rows * PLACES[1:width + 1]).sum(axis=2) + np.arange(bands, dtype=np.uint64))
                for i, own in zip(some, hashed.view(np.int64)):
                    keys[i] = own
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>"))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of each set: sets are linked if their intersection is ``percent`` of their union.

    Sets are ordered by size, so those that can reach the similarity of a given set lie in a row. Once
    a set has joined a group it is not compared with the rest of the group.
    """
    order = np.argsort([len(own) for own in sets], kind="stable")
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    own_shingles = np.split(flat, ends[:-1])
    group, marked = np.full(len(sets), -1), np.zeros(flat.max() + 1, np.int32)
    left, left_sizes, left_flat = np.arange(len(sets)), sizes, flat
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        queue = [seed]
        while queue:
            now = queue.pop()
            group[now] = seed
            if now == seed:
                keep = left != seed
                left_flat = left_flat[np.repeat(keep, left_sizes)]
                left, left_sizes = left[keep], left_sizes[keep]
            size = sizes[now]
            low = np.searchsorted(left_sizes, -(-size * percent // 100))
            high = np.searchsorted(left_sizes, size * 100 // percent, "right")
            if low >= high:
                continue
            starts = np.cumsum(left_sizes) - left_sizes
            last = starts[high - 1] + left_sizes[high - 1]
            marked[own_shingles[now]] = 1
            shared = np.add.reduceat(marked[left_flat[starts[low]:last]], starts[low:high] - starts[low])
            marked[own_shingles[now]] = 0
            hits = low + np.flatnonzero(100 * shared >= percent * (size + left_sizes[low:high] - shared))
            if len(hits):
                queue += left[hits].tolist()
                group[left[hits]] = seed
                keep = np.ones(len(left), bool)
                keep[hits] = False
                left_flat = left_flat[np.repeat(keep, left_sizes)]
                left, left_sizes = left[keep], left_sizes[keep]
    found = np.empty(len(sets), np.int64)
    found[order] = order[group]
    return found


def confirmed_links(documents: DataFrame, members: DataFrame, words: int, percent: int,
                    block_shingles: int) -> DataFrame:
    """Links ``(a, b)`` between documents of one candidate group, from their full shingle sets.

    ``members`` holds ``(doc_id, candidates, n_shingles)``. A group of more than ``block_shingles`` is
    dealt into blocks and every two blocks are compared in a task of their own, so tasks stay bounded
    and no pair is left out.
    """
    sizes = members.groupBy("candidates").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / block_shingles).cast("int")
    block = F.pmod(F.xxhash64("member"), "blocks").cast("int")
    partner = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    tasks = (members.join(sizes, "candidates").withColumn("blocks", blocks)
             .withColumnRenamed("doc_id", "member").withColumn("block", block)
             .select("member", "candidates", "block",
                     F.explode(F.when(F.col("blocks") > 1, partner).otherwise(F.array(F.lit(0)))).alias("other"))
             .select("member", "candidates", F.least("block", "other").alias("one"),
                     F.greatest("block", "other").alias("two")))

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("member").to_numpy()
        sets = shingle_sets(table.column("text").to_pylist(), words)
        return pa.table({"a": ids, "b": ids[linked_groups(sets, percent)]})

    # A merge join at every size: the members are a share of all documents, so they can't be broadcast.
    return (documents.select("doc_id", "text").join(tasks.hint("merge"), F.col("doc_id") == F.col("member"))
            .select("member", "text", "candidates", "one", "two")
            .groupBy("candidates", "one", "two").applyInArrow(link, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80,
                    block_shingles: int = 3_000_000) -> DataFrame:
    """Groups of documents whose shingle sets overlap: ``(doc_id, n_shingles, component_id, kept)``.

    Two documents are linked if the intersection of their sets of ``words``-word shingles is at least
    ``percent`` of the union. ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the document that has it. Null, empty and blank texts are linked with nothing. Repeated rows of an id
    are one document's; rows without an id are kept and stay alone. A linked pair is missed only if it
    shares no bucket, with a chance below 1 in 10,000 at the lowest similarity.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = stored(sketches(texts, words, percent), "sketches")
    sets = (known.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("set_key")
            .agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands")))
    firsts = stored(sets, "shingle-sets")
    buckets = firsts.select("first_id", F.explode("bands").alias("band"))
    centres = (buckets.groupBy("band").agg(F.min("first_id").alias("centre"), F.count(F.lit(1)).alias("held"))
               .where(F.col("held") > 1).select("band", "centre"))
    edges = buckets.join(centres, "band").where(F.col("first_id") != F.col("centre"))
    candidates = stored(edges.select(F.col("first_id").alias("a"), F.col("centre").alias("b")).distinct(), "candidates")
    groups = connected_components(candidates)
    members = stored(groups.join(firsts, F.col("id") == F.col("first_id"))
                     .select(F.col("id").alias("doc_id"), F.col("label").alias("candidates"), F.col("size").alias("n_shingles")),
                     "candidate-groups")
    links = connected_components(stored(confirmed_links(texts, members, words, percent, block_shingles), "links"))
    labels = firsts.join(links, F.col("first_id") == F.col("id"), "left").select(
        F.col("set_key").alias("key"), F.coalesce("label", "first_id").alias("label"))
    joined = known.join(labels, (F.col("set_key") == F.col("key")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, base, "documents"), words=3, percent=85)
