"""Quality rules: statistics of each document, and an isolation forest that finds unusual ones.

A tree splits rows at random values of random statistics. Unusual rows are soon alone, so a short mean path
over many trees marks a document whose statistics are unlike the rest. Where the random splits lie is drawn
around some good documents; how many rows share each leaf, and how short a path is too short, is learnt from
all labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import mixed, range_hashes, sampled, stored, text_slices
from mapweave.llm.near_duplicates import BLANK, PLACES
from mapweave.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines")
BASE_COUNTS = COUNTS[:5]
RATIOS = (("word_chars", "n_words"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("n_symbols", "word_chars"),
          ("n_marks", "word_chars"))
BLANKS = " \t\n\v\f\r"
LENGTH_DIGITS = 3
"""Digits of path lengths, so that all labelled documents are counted by some thousand lengths."""

KINDS = {"n_symbols": b"#*$%&|<>", "n_marks": bytes(c for c in range(33, 127) if not chr(c).isalnum())}


def rule_counts(texts: list[str]) -> np.ndarray:
    """One row of COUNTS for each text.

    Words are runs of characters between blanks. A line is repeated if it holds a word and equals an
    earlier line. A word is repeated if it lies in three words in a row that occur twice or more.
    """
    parts = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
    starts = np.cumsum([1, *(len(part) + 1 for part in parts)])
    blank = BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    words = range_hashes(data, edges[::2], edges[1::2])
    bounds = np.searchsorted(edges[::2], starts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[starts[1:]] - total[starts[:-1]]

    threes = mixed(words[:-2] * PLACES[1] + words[1:-1] * PLACES[2] + words[2:] * PLACES[3])
    repeated = np.zeros(len(texts), np.int64)
    lines, held_lines = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, (first, last) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        if last - first > 3:
            own = threes[first:last - 2]
            order = np.argsort(own)
            same = own[order[1:]] == own[order[:-1]]
            if same.any():
                twice = np.zeros(last - first - 2, bool)
                twice[order[1:][same]] = twice[order[:-1][same]] = True
                covered = np.zeros(last - first, bool)
                for shift in range(3):
                    covered[shift:shift + len(twice)] |= twice
                repeated[i] = covered.sum()
        held = [line for line in texts[i].split("\n") if line.strip(BLANKS)]
        lines[i], held_lines[i] = len(held) - len(set(held)), len(held)
    found = {"n_words": np.diff(bounds), "word_chars": per_text(~blank & ((data & 0xC0) != 0x80)),
             "n_dup_lines": lines, "n_repeat_words": repeated, "n_lines": held_lines}
    found |= {name: per_text(np.isin(np.arange(256), list(own))[data]) for name, own in KINDS.items()}
    return np.stack([found[name] for name in COUNTS], axis=1)


def document_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and COUNTS of every document; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            counts = rule_counts([text or "" for text in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(own, pa.int64()) for own in counts.T)],
                                  ["doc_id", *COUNTS])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)))


def rule_statistics(counts: np.ndarray) -> np.ndarray:
    """What the forest sees of rows of COUNTS: RATIOS, none of which depends on the text's length."""
    return np.stack([counts[:, COUNTS.index(part)] / np.maximum(counts[:, COUNTS.index(whole)], 1)
                     for part, whole in RATIOS], axis=1)


class IsolationForest:
    """Trees of random splits, held as arrays: one row for each tree, one column for each node.

    Splits are drawn from a range wider than the sample's by ``margin`` times its width on either side, so
    that rows far from the sample are parted from it sooner than the rows at its edge. A statistic that is
    the same in a whole sample is split around its value, within the width that it has in all rows and at
    least LEAST_WIDTH, so that rows with another value are parted as well.

    Besides ``trees`` that split all statistics there are as many for each one alone, so that a row unusual
    in a single statistic is found as soon as one unusual in many.
    """

    LEAST_WIDTH = 0.01

    def __init__(self, rows: np.ndarray, trees: int = 50, sample: int = 256, margin: float = 2.0, seed: int = 0):
        self.rng, self.margin = np.random.default_rng(seed), margin
        depth = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        nodes = 2 ** (depth + 1) - 1
        self.depth = depth
        self.trees = trees
        trees *= rows.shape[1] + 1
        self.feature = np.zeros((trees, nodes), np.int64)
        self.split = np.full((trees, nodes), np.inf)
        self.length = np.zeros((trees, nodes))
        self.level = np.zeros((trees, nodes))
        self.sample = min(sample, len(rows))
        widths = np.maximum(np.ptp(rows, axis=0), self.LEAST_WIDTH)
        for tree in range(trees):
            own = rows[self.rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            only = tree // self.trees - 1
            used = np.arange(rows.shape[1]) if only < 0 else np.array([only])
            self._grow(tree, 0, 0, own, np.where(np.ptp(own, axis=0) > 0, 0.0, widths), used)

    @staticmethod
    def _expected(rows: int) -> float:
        """Mean path length of an unsuccessful search among so many rows."""
        return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else 1.0

    def _grow(self, tree: int, node: int, level: int, rows: np.ndarray, widths: np.ndarray,
              used: np.ndarray) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) > 1 else (np.zeros(1), np.zeros(1))
        open_features = used[((high > low) | (widths > 0))[used]] if len(rows) > 1 else ()
        if level == self.depth or not len(open_features):
            # Rows that end here go on to the left below, so the leaf's length is set on that path.
            while node < self.length.shape[1]:
                self.level[tree, node] = level
                self.length[tree, node] = level + self._expected(len(rows))
                node = 2 * node + 1
            return
        feature = self.rng.choice(open_features)
        beyond = self.margin * max(high[feature] - low[feature], widths[feature])
        split = self.rng.uniform(low[feature] - beyond, high[feature] + beyond)
        self.feature[tree, node], self.split[tree, node] = feature, split
        below = rows[:, feature] <= split
        self._grow(tree, 2 * node + 1, level + 1, rows[below], widths, used)
        self._grow(tree, 2 * node + 2, level + 1, rows[~below], widths, used)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The node where each row ends, tree by tree."""
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > split[node])
            yield node

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that part each row from the others, in the trees that part it soonest."""
        total = np.zeros((len(self.feature) // self.trees, len(rows)))
        for tree, node in enumerate(self.leaves(rows)):
            total[tree // self.trees] += self.length[tree, node]
        return total.min(axis=0) / self.trees

    def fill(self, rows: np.ndarray) -> None:
        """Set path lengths by ``rows``, the number of all known rows in each node of each tree.

        They count by their share, so that lengths don't depend on how many rows are known.
        """
        shares = self.sample * rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
        sizes = np.arange(self.sample + 1)
        self.length = self.level + np.interp(shares, sizes, [self._expected(size) for size in sizes.tolist()])


def rows_in_leaves(rows: DataFrame, forest: IsolationForest) -> np.ndarray:
    """How many of ``rows``, which hold COUNTS, end in each node of each tree."""
    shape = forest.length.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(shape, np.int64)
        for batch in batches:
            for tree, node in enumerate(forest.leaves(rule_statistics(batch.to_numpy()))):
                found[tree] += np.bincount(node, minlength=shape[1])
        tree, node = np.nonzero(found)
        yield pd.DataFrame({"tree": tree, "node": node, "n": found[tree, node]})

    sums = (rows.select(*COUNTS).mapInPandas(run, "tree long, node long, n long")
            .groupBy("tree", "node").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(shape)
    total[sums["tree"], sums["node"]] = sums["n"]
    return total


def calibrated_threshold(lengths: np.ndarray, good: np.ndarray, lost: float, rows: np.ndarray | None = None) -> float:
    """The longest path that still marks a document as unusual.

    It parts good from bad labelled rows best, while at most the share ``lost`` of the good ones falls
    below it. Without labelled rows of both kinds nothing is unusual. ``rows`` says how many rows each length
    stands for; without it, one.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(lengths, kind="stable")
    rows = np.ones(len(lengths)) if rows is None else rows
    good_below = np.cumsum((rows * good)[order]) / rows[good].sum()
    bad_below = np.cumsum((rows * ~good)[order]) / rows[~good].sum()
    last_of_ties = np.append(lengths[order][1:] != lengths[order][:-1], True)
    gain = np.where(last_of_ties & (good_below <= lost), bad_below - good_below, -1.0)
    best = int(gain.argmax())
    if gain[best] <= 0:
        return -np.inf
    above = lengths[order][best + 1] if best + 1 < len(order) else lengths[order][best]
    return float((lengths[order][best] + above) / 2)


def judged_documents(documents: DataFrame, labels: DataFrame, split_rows: int = 20000,
                     lost: float = 0.001) -> DataFrame:
    """Rule counts and verdict of every document: ``doc_id``, COUNTS, ``base_failed``, ``path_length``, ``kept``.

    A document fails the base rules with fewer than 50 words, or with more than half of its words
    repeated. Of the others, those whose path in the forest is short are rejected. ``labels`` holds
    ``(doc_id, quality)`` with 1 for good documents and 0 for bad ones. All labelled documents that pass the
    base rules count: the good ones fill the forest's leaves, and the threshold is set on both kinds, losing
    at most the share ``lost`` of the good. Only the places of the random splits are drawn around about
    ``split_rows`` good ones, taken by a hash of their id. Repeated rows give repeated results, null texts
    fail, and without labels only the base rules decide.
    """
    counts = stored(document_counts(documents), "rule-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").cast("long").alias("labelled"), "quality")
    judged = stored(counts.where(~failed).join(known, F.col("doc_id") == F.col("labelled"))
                    .select("doc_id", *COUNTS, (F.col("quality") == 1).alias("good")), "labelled-counts")
    rows = sampled(judged.where("good"), split_rows).select("doc_id", *COUNTS).toPandas().sort_values(["doc_id", *COUNTS])
    forest, threshold = None, -np.inf
    if len(rows):
        forest = IsolationForest(rule_statistics(rows[list(COUNTS)].to_numpy()))
        forest.fill(rows_in_leaves(judged.where("good"), forest))

    def measure(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.path_length(rule_statistics(np.stack(columns, axis=1))).round(LENGTH_DIGITS))

    length = F.pandas_udf(measure, "double")(*COUNTS) if forest else F.lit(None).cast("double")
    if forest:
        found = judged.select(length.alias("length"), "good").groupBy("length", "good").count().toPandas().sort_values(["length", "good"])
        threshold = calibrated_threshold(found["length"].to_numpy(), found["good"].to_numpy(), lost, found["count"].to_numpy())
    return (counts.withColumn("base_failed", failed).withColumn("path_length", length)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("path_length") > float(threshold), F.lit(True))))


def documents_by_quality(spark: SparkSession, base: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    judged = judged_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return judged.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "path_length")
