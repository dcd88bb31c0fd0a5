"""Removal of lines that many documents share.

Lines are known by a 128-bit hash of their normalised text. Batches of documents, newest first, are
added to an index of sorted runs: each batch is merge-joined with the runs written so far, and the
keys it does not find there (the anti-join) are new, so the batch holds their newest document. The
batch then becomes a run of its own. When a level has enough runs they are compacted into one run of
the next level, so a key is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mapweave.llm.common import stored, text_slices
from mapweave.sources.tables import read_table

BLANKS = " \t\n\v\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """Hash of a line without outer blanks and with A-Z in lower case; none for short lines."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, key)`` for every different line of at least ``min_chars`` code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids, keys = [], []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = {line_key(line, min_chars) for line in (text or "").split("\n") if len(line) >= min_chars}
                own.discard(None)
                ids += [doc_id] * len(own)
                keys += own
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, key binary"))


class LineRuns:
    """Levelled sorted runs of ``(key, documents, newest)``, one row for each key in a run.

    Batches must come with falling document ids: the first batch that has a key then fixes its
    newest document, and later ones only add to the count.
    """

    def __init__(self, fan_out: int = 3):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _write(rows: DataFrame, level: int) -> DataFrame:
        return stored(rows.repartitionByRange("key").sortWithinPartitions("key"), f"line-run-{level}")

    def add(self, batch: DataFrame) -> None:
        """Add the ``(doc_id, key)`` rows of one batch."""
        counted = batch.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("newest"))
        for run in self._runs():
            known = run.where(F.col("newest").isNotNull()).select("key", F.lit(True).alias("known"))
            counted = (counted.join(known.hint("merge"), "key", "left")
                       .select("key", "documents", F.when(F.col("known").isNull(), F.col("newest")).alias("newest")))
        self.levels[0].append(self._write(counted, 0))
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(self.levels[level]), level + 1))
            self.levels[level] = []
            level += 1

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("key")
                .agg(F.sum("documents").alias("documents"), F.max("newest").alias("newest")))

    def totals(self) -> DataFrame:
        """``(key, documents, newest)`` over all batches."""
        return self._merged(self._runs())


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5,
                        batches: int = 4) -> DataFrame:
    """Drop long lines found in many documents from all but the newest document that has them.

    Lines are split at ``\\n`` and compared without outer blanks and without regard to the case of
    A-Z. A line of at least ``min_chars`` code points that at least ``min_documents`` documents hold
    stays only in the one with the largest ``doc_id``, with all its repeats there. All columns are
    kept; ``text`` has the remaining lines, ``n_lines`` the number before and ``n_dropped`` the number
    gone (input columns of these two names are replaced). A null text stays null and counts as one
    empty line. Every row counts as a document, repeated rows too; rows without an id lose nothing.
    """
    keys = stored(line_keys(documents, min_chars), "line-keys")
    bounds = keys.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    index = LineRuns()
    edges = [None, *sorted(set(bounds), reverse=True), None]
    newest_first = F.coalesce("doc_id", F.lit(2**63 - 1))
    for above, below in zip(edges, edges[1:]):
        part = keys if above is None else keys.where(newest_first <= above)
        index.add(part if below is None else part.where(newest_first > below))
    # Stored, so that the join below reads both sides from shuffles and Spark can split very common lines.
    common = stored(index.totals().where(F.col("documents") >= min_documents).select("key", "newest"), "common-lines")
    gone = (keys.join(common, "key").where(F.col("doc_id") != F.col("newest"))
            .groupBy(F.col("doc_id").alias("gone_from")).agg(F.collect_list("key").alias("gone_keys")))

    kept = documents.drop("n_lines", "n_dropped")
    schema = StructType([*kept.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    width = len(kept.columns)
    place = kept.columns.index("text")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, totals, dropped = [], [], []
            for text, own in zip(part.column(place).to_pylist(), part.column(width).to_pylist()):
                lines = (text or "").split("\n")
                totals.append(len(lines))
                if own:
                    own = set(own)
                    lines = [line for line in lines if line_key(line, min_chars) not in own]
                    text = "\n".join(lines)
                texts.append(text)
                dropped.append(totals[-1] - len(lines))
            columns = [*part.columns[:width], pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    joined = kept.join(gone, kept["doc_id"] == gone["gone_from"], "left")
    plain = [kept[name].alias(f"column_{i}") for i, name in enumerate(kept.columns)]  # can't clash with gone_keys
    return joined.select(*plain, gone["gone_keys"]).mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document once lines of 40 characters shared by 5 documents are dropped."""
    kept = drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
