"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Full pieces fill a sequence by themselves.
All pieces are dealt into random groups, and each group is packed by first-fit decreasing: a
tournament tree over the room left in each sequence finds the first one that fits in logarithmic
time. Only lengths and checksums are shuffled, never tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.byte_bpe import encoder
from mapweave.llm.common import stored, text_slices
from mapweave.sources.tables import read_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"


def token_pieces(documents: DataFrame, ranks: str, capacity: int, end_token: int) -> DataFrame:
    """Cut every document's token ids, closed by ``end_token``, into pieces of ``capacity`` at most.

    A null or empty text is the end token alone. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian unsigned 32-bit integers.
    """
    closing = end_token.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(ranks).encode(texts)):
                ids += closing
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start:start + 4 * capacity]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.record_batch(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, longest first into the first sequence with room.

    The tree's leaves hold the room left in each sequence and its inner nodes the larger of their
    children, so the leftmost leaf with enough room is found from the root.
    """
    leaves = 1 << max(1, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, group_size: int = 32768) -> DataFrame:
    """Place pieces into sequences of ``capacity``: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length``; it is read twice, so pass a stored table.
    Groups hold about ``group_size`` pieces whatever the size of the table. A piece's group follows
    from its document and start, so a rerun gives the same sequences.
    """
    groups = pieces.count() // group_size + 1
    columns = [field.split()[0] for field in PACKED.split(", ")]

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=key[0] * 2**32 + sequence, offset=offset)[columns]

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("bin")
    return pieces.select(*columns[:-2], group).groupBy("bin").applyInPandas(run, PACKED)


def packed(documents: DataFrame, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack documents, each closed by token 1: one row for each piece.

    Null texts are empty, repeated rows are packed again, and other columns than ``doc_id`` and ``text`` are
    left out. The vocabulary is looked up in the folder named by TOKENIZER_DIR.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(token_pieces(documents, ranks, capacity, 1), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packed(read_table(spark, base, "documents"))
