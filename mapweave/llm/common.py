"""Helpers shared by the text operators: batch slicing, hashing and stored intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.session import shared_folder

SLICE_BYTES = 2 << 20
"""Text handled at once inside a task; numpy temporaries are a small multiple of it."""

MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts lineage, survives lost executors, and gives the optimizer the table's real size.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """Pass at most ``size`` bytes to Python at once in the jobs that run meanwhile; the setting is put back."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, the same ones in each run: those whose ``doc_id`` has a low hash."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < int(share * 2**31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijective finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    up = np.cumprod(np.full(size, BASE, np.uint64))
    return up, np.cumprod(np.full(size, pow(BASE, -1, 2**64), np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``, the same wherever the bytes stand.

    They are differences of one running sum, so their cost does not depend on the ranges' lengths. The
    first byte of ``data`` belongs to no range.
    """
    up, down = _powers(max(SLICE_BYTES, 1 << len(data).bit_length()))
    total = np.cumsum(LETTERS[data] * up[:len(data)])
    return mixed((total[ends - 1] - total[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64))
