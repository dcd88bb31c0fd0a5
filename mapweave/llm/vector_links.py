"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors of cosine c are sqrt(2 - 2c) apart, so the least cosine is a largest distance, epsilon.
Vectors are turned onto their principal dimensions and sorted by the cells of a grid of that width, the
leading dimension first. The sequence is cut into intervals. Two intervals are joined by halving them
until they are small, and wherever the boxes around two parts are further apart than epsilon, the whole
rest of their pairs is skipped. What is left is compared by matrix products. No pair is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import stored
from mapweave.operators.components import connected_components
from mapweave.sources.tables import read_table

LEADING = 8
"""Principal dimensions whose grid cells make up the order."""

TILE = 1024
"""Vectors compared by one matrix product."""

SAMPLE = 10_000
"""Vectors, chosen by a hash of their ids, that the principal dimensions are found from. They turn the
space only, so they have no effect on which pairs are found."""

INTERVAL_ROWS = 200_000
"""Most vectors of an interval, about; a task holds two intervals."""


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and no component is null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """A column of vectors as rows of length 1."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True, initial=0)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, rows: int) -> np.ndarray:
    """Orthogonal axes, those along which the sampled unit vectors vary most first."""
    share = min(1.0, SAMPLE / rows)
    some = vectors.where(F.pmod(F.xxhash64("rep"), F.lit(2**31)) < int(share * 2**31)).select("vector").toArrow()
    if not some.num_rows:
        some = vectors.select("vector").limit(1).toArrow()
    return np.linalg.eigh(np.atleast_2d(np.cov(unit_rows(some["vector"]), rowvar=False, bias=True)))[1][:, ::-1]


class Interval:
    """A part of the sequence, in grid order, with the box around each of its parts on demand."""

    def __init__(self, rows: np.ndarray, axes: np.ndarray, epsilon: float):
        turned = rows @ axes
        cells = np.floor(turned[:, :LEADING] / epsilon)
        self.order = np.lexsort(cells.T[::-1])
        self.rows, self.turned = rows[self.order], turned[self.order]
        self.single = self.rows.astype(np.float32)
        self.boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if (start, end) not in self.boxes:
            part = self.turned[start:end]
            self.boxes[start, end] = part.min(axis=0), part.max(axis=0)
        return self.boxes[start, end]


def distant(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], epsilon: float) -> bool:
    """Whether no two vectors in two boxes are within epsilon."""
    gap = np.maximum(0, np.maximum(one[0] - other[1], other[0] - one[1]))
    return float(gap @ gap) > epsilon * epsilon * (1 + 1e-9)


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels of the groups after joining each ``a`` with its ``b``; a group's label is its first member."""
    while True:
        one, other = labels[a], labels[b]
        open_edges = one != other
        if not open_edges.any():
            return labels
        a, b, one, other = a[open_edges], b[open_edges], one[open_edges], other[open_edges]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(up := labels[labels], labels):
            labels = up


def linked(left: Interval, right: Interval, weights: tuple[np.ndarray, np.ndarray], cosine: float,
           epsilon: float, tile: int) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row of two intervals is linked with across them, and the groups that links form.

    Both cover the rows of ``left``, then those of ``right``. An interval joined with itself counts on the
    left only.
    """
    same, size = left is right, len(left.rows)
    counts, labels = np.zeros(size + len(right.rows), np.int64), np.arange(size + len(right.rows))
    shift = 0 if same else size
    slack = 1e-6 + 2.4e-7 * left.rows.shape[1]  # what single precision may be off by
    open_parts = [((0, size), (0, len(right.rows)))]
    while open_parts:
        (a, b), (c, d) = open_parts.pop()
        if a >= b or c >= d or same and c < a or distant(left.box(a, b), right.box(c, d), epsilon):
            continue
        if max(b - a, d - c) > tile:
            if same and (a, b) == (c, d) or b - a == d - c:
                middle, other = (a + b) // 2, (c + d) // 2
                open_parts += [(x, y) for x in ((a, middle), (middle, b)) for y in ((c, other), (other, d))]
            elif b - a > d - c:
                open_parts += [((a, (a + b) // 2), (c, d)), (((a + b) // 2, b), (c, d))]
            else:
                open_parts += [((a, b), (c, (c + d) // 2)), ((a, b), ((c + d) // 2, d))]
            continue
        near = left.single[a:b] @ right.single[c:d].T
        if near.max() < cosine - slack:
            continue
        one, other = np.nonzero(near >= cosine - slack)
        unsure = near[one, other] < cosine + slack
        exact = np.ones(len(one), bool)
        exact[unsure] = np.einsum("ij,ij->i", left.rows[a + one[unsure]], right.rows[c + other[unsure]]) >= cosine
        one, other = a + one[exact], c + other[exact]
        if same:
            apart = one < other if a == c else slice(None)
            one, other = one[apart], other[apart]
        counts[:size] += np.bincount(one, weights[1][other], size).astype(np.int64)
        counts[shift:shift + len(right.rows)] += np.bincount(other, weights[0][one], len(right.rows)).astype(np.int64)
        labels = merged(labels, one, shift + other)
    return counts, labels


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, tile: int = TILE) -> DataFrame:
    """Links between vectors of at least the given cosine: ``(vec_id, n_links, component_id, kept)``.

    ``tile`` bounds the vectors compared by one matrix product.

    ``vectors`` holds ``vec_id`` and ``embedding``. ``n_links`` counts the other vectors that a vector is
    linked with, ``component_id`` is the smallest id that links lead to, and ``kept`` marks the vector that
    has it. Equal vectors are compared once for all. Vectors without a direction (null or zero ones, and
    those with a null or non-finite component) are linked with nothing, nor are those without an id or
    with another number of dimensions than most have. Repeated rows of an id are one vector's.
    """
    known = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = known.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    width = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return known.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # Equal vectors share a digest, which is shorter to join on.
    key = F.when(usable(F.col("vector")) & (F.size("vector") == width["width"]) & F.col("vec_id").isNotNull(),
                 F.sha2(F.to_json("vector"), 256))
    keyed = stored(known.select("vec_id", "vector", key.alias("key")), "vectors")
    distinct = stored(keyed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("vec_id").alias("rep"), F.count_distinct("vec_id").alias("weight"), F.any_value("vector").alias("vector")), "distinct-vectors")
    rows, epsilon = distinct.count(), max(1e-6, math.sqrt(max(0.0, 2 - 2 * cosine)))
    axes = principal_axes(distinct, rows)

    parallel = distinct.sparkSession.sparkContext.defaultParallelism
    intervals = max(math.ceil(math.sqrt(2 * parallel)), math.ceil(rows / INTERVAL_ROWS))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    along = lambda axis: F.aggregate(F.zip_with("vector", F.lit(axis.tolist()), lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    leading = [F.floor(along(axis) / length / epsilon) for axis in axes.T[:LEADING]]
    ordered = stored(distinct.repartitionByRange(intervals, *leading, F.col("rep")).withColumn("interval", F.spark_partition_id()), "vector-sequence")
    others = F.sequence(F.lit(0), F.lit(intervals - 1))
    dealt = ordered.withColumn("other", F.explode(others)).select(
        F.least("interval", "other").alias("one"), F.greatest("interval", "other").alias("two"), "interval", "rep", "weight", "vector")

    def join(table: pa.Table) -> pa.Table:
        one, two = table["one"][0].as_py(), table["two"][0].as_py()
        own = table["interval"].to_numpy()
        sides = [table.filter(pa.array(own == interval)) for interval in sorted({one, two})]
        if not all(side.num_rows for side in sides):
            return pa.table({name: pa.array([], pa.int64()) for name in ("rep", "links", "near")})
        parts = [Interval(unit_rows(side["vector"]), axes, epsilon) for side in sides]
        ids, weights = ([side[name].to_numpy()[part.order] for side, part in zip(sides, parts)] for name in ("rep", "weight"))
        counts, labels = linked(parts[0], parts[-1], (weights[0], weights[-1]), cosine, epsilon, tile)
        ids, found = np.concatenate([ids[0], ids[-1]]), np.flatnonzero(counts)
        return pa.table({"rep": ids[found], "links": counts[found], "near": ids[labels[found]]})

    found = stored(dealt.groupBy("one", "two").applyInArrow(join, "rep long, links long, near long"), "vector-links")
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    labelled = (distinct.select("key", "rep", "weight").join(counts, "rep", "left").join(groups, F.col("rep") == F.col("id"), "left")
                .select(F.col("key").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                        F.coalesce("label", "rep").alias("label")))
    component = F.coalesce("label", "vec_id")
    return keyed.join(labelled, F.col("key") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Links between all embeddings of cosine 0.9 or more."""
    return linked_vectors(read_table(spark, base, "embeddings"))
