"""Similarity digests of documents from their improbable byte windows.

Each window of 64 bytes has an entropy (the collision entropy of its bytes). How often each level of
entropy occurs is counted over the whole corpus, and the rarer a window's level, the better it ranks.
Windows that rank best among most of their neighbours are a document's features. They are hashed into
a chain of Bloom filters, and two documents are as alike as the bits that their filters share beyond
what chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mapweave.llm.common import range_hashes, text_slices

WINDOW = 64
NEIGHBOURS = 64
POPULAR = 16
"""A feature ranks best in at least this many of the NEIGHBOURS-long runs of windows it lies in."""

FILTER_BITS = 2048
FEATURES = 160
"""Features that a filter takes before the next one is begun."""

SHORT, SHORT_WINDOW = 168, 8
"""Texts of fewer bytes than SHORT have all their windows of SHORT_WINDOW bytes as features."""

LEVELS = WINDOW * (WINDOW - 1) // 2 + 1
WEAK = 480
"""Windows with more equal byte pairs than this are fill characters, and no features."""


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each window, its number of equal byte pairs; the collision entropy falls as it grows.

    When the window moves by a byte, the pairs of the byte that leaves are lost and those of the byte
    that enters are won, so counting each byte's equals at the 63 distances on either side is enough.
    """
    behind, ahead = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        behind[distance:] += same
        ahead[:-distance] += same
    first = data[:WINDOW]
    pairs = int((np.bincount(first) * (np.bincount(first) - 1)).sum()) // 2
    moves = behind[WINDOW:].astype(np.int32) - ahead[:len(data) - WINDOW]
    return np.concatenate([[pairs], pairs + np.cumsum(moves)])


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array with gaps, and where each begins and ends.

    The first gap is as long as those between the windows of two texts, so that a text's features don't
    depend on its place.
    """
    parts = [text.encode() for text in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = NEIGHBOURS - 1 + np.cumsum(sizes + 1) - sizes
    return np.frombuffer(b"\0".join([bytes(NEIGHBOURS - 1), *parts, bytes(WINDOW)]), np.uint8), starts, starts + sizes


def _inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which windows lie within one text."""
    change = np.zeros(size + 1, np.int8)
    whole = ends - starts >= WINDOW
    change[starts[whole]] = 1
    np.subtract.at(change, ends[whole] - WINDOW + 1, 1)
    return np.cumsum(change[:size], dtype=np.int8).astype(bool)


def level_ranks(texts: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how rare it is in the ``text`` column, the rarest first.

    All windows of all texts are counted; one row for each level reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in text_slices(batches, "text", 1 << 20):
            data, starts, ends = _joined([text or "" for text in batch.column("text").to_pylist()])
            pairs = equal_pairs(data)
            counts += np.bincount(pairs[_inside(starts, ends, len(pairs))], minlength=LEVELS)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())], ["level", "seen"])

    counted = (texts.select(F.col("text").cast("string")).mapInArrow(run, "level long, seen long")
               .groupBy("level").agg(F.sum("seen").alias("seen")).collect())
    seen = np.zeros(LEVELS, np.int64)
    for row in counted:
        seen[row["level"]] = row["seen"]
    ranks = np.empty(LEVELS, np.uint32)
    ranks[np.argsort(seen, kind="stable")] = np.arange(LEVELS)
    ranks[WEAK:] = LEVELS
    return ranks


def fingerprints(texts: list[str], ranks: np.ndarray) -> list[str]:
    """Each text's chain of Bloom filters in base64; an empty text has an empty one.

    Longer texts without a feature, such as fill characters, have their whole text as the only one.
    """
    data, starts, ends = _joined(texts)
    pairs = equal_pairs(data)
    best = ranks[pairs].astype(np.uint64) << np.uint64(32) | np.arange(len(pairs), dtype=np.uint64)
    best[~_inside(starts, ends, len(pairs))] = best[pairs >= WEAK] = np.uint64(2**64 - 1)
    reach = 1
    while reach < NEIGHBOURS:
        best[:-reach] = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    edges = np.flatnonzero(np.diff(best, prepend=np.uint64(0), append=np.uint64(0)))
    chosen = best[edges[:-1]]
    chosen = (chosen[(np.diff(edges) >= POPULAR) & (chosen != 2**64 - 1)] & np.uint64(2**32 - 1)).astype(np.int64)
    owner, sizes = np.searchsorted(starts, chosen, "right") - 1, ends - starts
    owner, chosen = owner[sizes[owner] >= SHORT], chosen[sizes[owner] >= SHORT]
    short = np.flatnonzero((sizes >= SHORT_WINDOW) & (sizes < SHORT))
    windows = sizes[short] - SHORT_WINDOW + 1
    small = np.repeat(starts[short] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    without = np.setdiff1d(np.flatnonzero(sizes), np.concatenate([owner, short]))
    owner = np.concatenate([owner, np.repeat(short, windows), without])
    hashes = range_hashes(data, np.concatenate([chosen, small, starts[without]]),
                          np.concatenate([chosen + WINDOW, small + SHORT_WINDOW, ends[without]]))
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    held = np.bincount(owner, minlength=len(texts))
    chains = -(-held // FEATURES)
    first = np.cumsum(chains) - chains
    place = np.arange(len(owner)) - (np.cumsum(held) - held)[owner]
    bits = np.zeros((int(chains.sum()), FILTER_BITS), np.uint8)
    for turn in range(5):
        bits[first[owner] + place // FEATURES, (hashes >> np.uint64(11 * turn)) & np.uint64(FILTER_BITS - 1)] = 1
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:a + n].tobytes()).decode() for a, n in zip(first.tolist(), chains.tolist())]


def with_fingerprints(documents: DataFrame, columns: dict[str, str], ranks: np.ndarray) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to its new name.

    Other columns are kept, but for those that have one of the new names. A null text is empty. Equal texts
    have equal fingerprints under the same ``ranks``.
    """
    others = [field for field in documents.schema if field.name not in {*columns, *columns.values()}]
    schema = StructType([*others, *(StructField(name, StringType()) for name in columns.values())])
    names = [field.name for field in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(columns)), 1 << 20):
            made = [pa.array(fingerprints([text or "" for text in batch.column(column).to_pylist()], ranks), pa.string())
                    for column in columns]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *made], names=schema.names)

    return documents.select(*names, *columns).mapInArrow(run, schema)


def _alike(one: str | None, other: str | None) -> float:
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    chains = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other)),
                    key=len)
    sizes = [np.bitwise_count(chain).sum(axis=1, dtype=np.int64) for chain in chains]
    shared = np.bitwise_count(chains[0][:, None] & chains[1][None]).sum(axis=2, dtype=np.int64)
    least = np.minimum(sizes[0][:, None], sizes[1][None])
    chance = sizes[0][:, None] * sizes[1][None] / FILTER_BITS
    return float(np.clip((shared - chance) / np.maximum(least - chance, 1), 0, 1).max(axis=1).mean())


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1.

    Each filter of the shorter chain is held against the one most like it in the other chain. Bits shared
    by chance don't count.
    """
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_alike(a, b) for a, b in zip(left, right)], dtype=float)

    return F.pandas_udf(compare, "double")(one, other)
