"""Documents beside the one that follows them, without a window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 32 << 20
"""Text that a block of documents holds, about."""

LEAST = -2**63


def with_following(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, text, following)``: each text with the next one, in falling order of ids.

    The first document follows the last, so a single one follows itself. Documents without an id come last,
    and those of equal ids are in the order of their texts. Every row gives one row; a null text is empty.

    Texts are shuffled once, into blocks of neighbouring ids. The first document of a block is also sent to
    the block before it, whose last document it follows.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    shares = [number / blocks for number in range(1, blocks)]
    cuts = documents.agg(F.percentile_approx(key, shares, 100 * blocks)).first()[0] if shares else None
    block = _placed(sorted(set(cuts or [])))
    tops = documents.select(key.alias("key")).groupBy(block("key").alias("block")).agg(F.max("key").alias("top")).orderBy("block").toPandas()
    above = _looked_up(tops["top"].to_numpy(np.int64), np.roll(tops["block"].to_numpy(np.int32), -1))
    own, copy = (F.struct(F.col(name).alias("block"), F.lit(is_copy).alias("copy")) for name, is_copy in (("block", False), ("above", True)))
    dealt = (documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                              block(key).alias("block"), above(key).alias("above"))
             .select("doc_id", "text", F.explode(F.when(F.col("above") >= 0, F.array(own, copy)).otherwise(F.array(own))).alias("to"))
             .select("doc_id", "text", "to.block", "to.copy").repartition(max(1, len(tops)), "block"))
    in_block = Window.partitionBy("block").orderBy("copy", F.desc_nulls_last("doc_id"), "text")
    return dealt.withColumn("following", F.lead("text").over(in_block)).where(~F.col("copy")).select("doc_id", "text", "following")


def _placed(cuts: Sequence[int]):
    """Function of a column: how many cuts lie below each value."""
    return F.pandas_udf(lambda keys: pd.Series(np.searchsorted(np.array(cuts, np.int64), keys.to_numpy(np.int64)).astype(np.int32)), "int")


def _looked_up(keys: np.ndarray, values: np.ndarray):
    """Function of a column: the value of each key, or -1. ``keys`` are in order."""
    def find(column: pd.Series) -> pd.Series:
        at = np.searchsorted(keys, column.to_numpy(np.int64)).clip(max=len(keys) - 1)
        return pd.Series(np.where(keys[at] == column.to_numpy(np.int64), values[at], -1).astype(np.int32))

    return F.pandas_udf(find, "int")
