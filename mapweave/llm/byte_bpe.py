"""Byte-level BPE encoding and decoding of whole documents.

Text is split into pre-tokens without a regular expression. Every code point gets a class from a
table; a small automaton over the classes says where a pre-token starts. Each class is a function
from state to state, and function composition is associative, so the text is cut into lanes whose
composed functions are combined by a parallel scan; then all lanes run at once from their true
first state. The byte slices between the starts go through a cache of merged pairs.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import text_slices
from mapweave.sources.tables import read_table

ENCODED = "doc_id long, ids binary, offsets binary"

# Classes of code points. BLANK is white space followed by white space or the end of the text,
# GLUE a space before anything else, LONE other white space before anything else.
LETTER, NUMBER, OTHER, BLANK, GLUE, LONE, QUOTE_ONE, QUOTE_TWO, END = range(9)
# States: what the pre-token that holds the last code point can still take in.
FRESH, LETTERS, NUMBERS, OTHERS, BLANKS, JOINING, ONE_MORE, TWO_MORE = range(8)
STATES = 8
LANE = 256

# White space by the Unicode property of that name.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _automaton() -> tuple[bytes, bytes]:
    """Next state and "a pre-token starts here", each for ``class * STATES + state``."""
    after, starts = bytearray(256), bytearray(256)
    opened = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS, GLUE: JOINING, LONE: FRESH,
              QUOTE_ONE: ONE_MORE, QUOTE_TWO: TWO_MORE, END: FRESH}
    for kind, first in opened.items():
        for state in range(STATES):
            joins = {LETTER: (LETTERS, JOINING), NUMBER: (NUMBERS, JOINING), OTHER: (OTHERS, JOINING),
                     QUOTE_ONE: (OTHERS, JOINING), QUOTE_TWO: (OTHERS, JOINING), BLANK: (BLANKS,)}.get(kind, ())
            new, start = first, 1
            if kind == LETTER and state in (ONE_MORE, TWO_MORE):
                new, start = (FRESH if state == ONE_MORE else ONE_MORE), 0
            elif state in joins:
                new, start = (OTHERS if kind in (QUOTE_ONE, QUOTE_TWO) else first), 0
            after[kind * STATES + state], starts[kind * STATES + state] = new, start
    return bytes(after), bytes(starts)


AFTER, STARTS = _automaton()


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    kinds = np.fromiter((ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)), np.uint8, 0x110000)
    table[kinds == ord("L")] = LETTER
    table[kinds == ord("N")] = NUMBER
    table[WHITE_SPACE] = BLANK
    return table


def _looked_up(codes: np.ndarray, table: bytes) -> np.ndarray:
    """``table[codes]`` for byte arrays; translate() does it faster than fancy indexing."""
    return np.frombuffer(codes.tobytes().translate(table), np.uint8).reshape(codes.shape)


def _classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each code point, with what follows it taken into account."""
    kinds = _class_table()[points]
    kinds[ends] = END
    blank = kinds == BLANK
    lone = blank.copy()
    lone[:-1] &= ~(blank[1:] | (kinds[1:] == END))
    kinds[lone] = np.where(points[lone] == 0x20, GLUE, LONE)
    quotes = np.flatnonzero(points[:-1] == 0x27)
    if len(quotes):
        padded = np.append(points, (0, 0))
        one, two = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_ONE
        pair = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        kinds[quotes[pair]] = QUOTE_TWO
    return kinds


def token_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which pre-tokens start, by a scan over composed transition functions."""
    lanes = -(-len(kinds) // LANE)
    grid = np.full(lanes * LANE, END, np.uint8)
    grid[:len(kinds)] = kinds
    steps = np.ascontiguousarray((grid * np.uint8(STATES)).reshape(lanes, LANE).T)
    # The function each lane applies: row s holds the state it leads to from state s.
    composed = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], lanes, axis=1)
    for step in steps:
        composed = _looked_up(composed + step, AFTER)
    # Inclusive scan by doubling: after it, column i composes lanes 0..i.
    reach = 1
    while reach < lanes:
        chained = np.take_along_axis(composed[:, reach:], composed[:, :-reach].astype(np.intp), 0)
        composed = np.concatenate([composed[:, :reach], chained], axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], composed[FRESH, :-1]]).astype(np.uint8)
    seen = np.empty_like(steps)
    for i, step in enumerate(steps):
        seen[i] = step + state
        state = _looked_up(seen[i], AFTER)
    return np.flatnonzero(_looked_up(seen, STARTS).T.reshape(-1)[:len(kinds)])


def _merge_long(ids: list[int], pairs: dict[int, int]) -> list[int]:
    """Merge the lowest-ranked, leftmost pair first, with a heap for long pieces."""
    after, before, alive = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1)), [True] * len(ids)
    heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:]))
            if (rank := pairs.get(a << 32 | b)) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i, a, b = heapq.heappop(heap)
        j = after[i]
        if not alive[i] or j >= len(ids) or ids[i] != a or ids[j] != b:
            continue
        ids[i], alive[j], after[i] = rank, False, after[j]
        if after[j] < len(ids):
            before[after[j]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(ids):
                a, b = ids[left], ids[after[left]]
                if (found := pairs.get(a << 32 | b)) is not None:
                    heapq.heappush(heap, (found, left, a, b))
    return [x for x, kept in zip(ids, alive) if kept]


class Merger:
    """Merges the bytes of pieces: always the pair with the lowest rank, the leftmost of several."""

    WIDTHS = (8, 12, 16, 32)
    NONE = np.int32(2**31 - 1)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
                      for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.keys = np.sort(np.fromiter(self.pairs, np.int64, len(self.pairs)))
        self.found = np.array([self.pairs[k] for k in self.keys.tolist()], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or NONE."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.found[at], self.NONE)

    def packed(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, packed; short pieces are merged side by side."""
        out: list[bytes] = [b""] * len(pieces)
        short: dict[int, list[int]] = {width: [] for width in self.WIDTHS}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) <= self.WIDTHS[-1]:
                short[next(w for w in self.WIDTHS if len(piece) <= w)].append(i)
            else:
                merged = _merge_long(self.single[np.frombuffer(piece, np.uint8)].tolist(), self.pairs)
                out[i] = np.array(merged, "<u4").tobytes()
        for width, own in short.items():
            for i, ids in zip(own, self._merge_short([pieces[i] for i in own], width)):
                out[i] = ids
        return out

    def _merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """One row for each piece; every step merges one pair in each row that still has one."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], self.single[text], np.int32(-1))
        after = np.tile(columns + 1, (len(pieces), 1))
        before = after - 2
        ranks = np.full(ids.shape, self.NONE)
        row, at = np.nonzero(columns + 1 < sizes[:, None])
        ranks[row, at] = self.rank_of(ids[row, at], ids[row, at + 1])
        rows = np.arange(len(pieces))
        while len(rows):
            at = (ranks if len(rows) == len(ranks) else ranks[rows]).argmin(axis=1)
            low = ranks[rows, at]
            going = low != self.NONE
            if not going.all():
                rows, at, low = rows[going], at[going], low[going]
            gone = after[rows, at]
            following = after[rows, gone]
            ids[rows, at], ids[rows, gone], ranks[rows, gone] = low, -1, self.NONE
            after[rows, at] = following
            inner = following < sizes[rows]
            before[rows[inner], following[inner]] = at[inner]
            ranks[rows, at] = self.NONE
            ranks[rows[inner], at[inner]] = self.rank_of(low[inner], ids[rows[inner], following[inner]])
            left = before[rows, at]
            has = left >= 0
            ranks[rows[has], left[has]] = self.rank_of(ids[rows[has], left[has]], low[has])
        flat = ids[ids >= 0].astype("<u4").tobytes()
        ends = (np.cumsum((ids >= 0).sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file, or the vocabulary of a byte-level tokenizer .json file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Such files write each byte as a printable character: itself, or the next one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in model.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
            if token not in special}


class Encoder:
    """Encodes and decodes batches of texts with one rank file."""

    CACHED = 600_000

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.merger = Merger(ranks)
        self.cache: dict[bytes, bytes] = {}
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        if len(self.cache) > self.CACHED:
            self.cache.clear()
        joined = "\n".join(texts) + "\n"
        data = joined.encode()
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = token_starts(_classes(points, ends))
        if len(data) == len(points):
            offsets = starts
        else:
            width = (points > 0x7F).view(np.uint8) + (points > 0x7FF) + (points > 0xFFFF) + np.uint8(1)
            offsets = (np.cumsum(width, dtype=np.int64) - width)[starts]
        cuts = offsets.tolist()
        pieces = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        packed = list(map(self.cache.get, pieces))
        missing = [i for i, ids in enumerate(packed) if ids is None]
        new = list({pieces[i] for i in missing})
        self.cache.update(zip(new, self.merger.packed(new)))
        for i in missing:
            packed[i] = self.cache[pieces[i]]
        out, begin = [], 0
        for end in np.searchsorted(starts, ends).tolist():
            out.append(b"".join(packed[begin:end]))
            begin = end + 1
        return out

    def offsets(self, ids: bytes) -> bytes:
        """The byte at which each token ends in the encoded text, packed like the ids."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of packed ids whose token ends are known."""
        tokens, ends = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        shift = self.first[tokens] - (ends - self.lengths[tokens])
        return self.flat[np.repeat(shift, self.lengths[tokens]) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of one rank file, loaded once in each Python worker."""
    return Encoder(path)


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every text: one row ``(doc_id, ids, offsets)`` for each document.

    ``ids`` are packed little-endian unsigned 32-bit integers, ``offsets`` the byte at which each
    token ends in the UTF-8 text. A null or empty text has no ids. Special tokens in a text are
    ordinary text. Repeated rows give repeated results; other columns are ignored. ``ranks`` is a
    path that every executor can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            own = encoder(ranks)
            ids = own.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()),
                                   pa.array(map(own.offsets, ids), pa.binary())], ["doc_id", "ids", "offsets"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ENCODED)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes of encoded documents: ``(doc_id, ids, decoded)``; null ids decode to nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            ids, offsets = (batch.column(c).to_pylist() for c in ("ids", "offsets"))
            texts = [encoder(ranks).decode(i or b"", o or b"") for i, o in zip(ids, offsets)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())],
                                  ["doc_id", "ids", "decoded"])

    return (encoded.select(F.col("doc_id").cast("long"), "ids", "offsets")
            .mapInArrow(run, "doc_id long, ids binary, decoded binary"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Length and digests of every document's token ids, and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = decode(encode(read_table(spark, base, "documents"), ranks), ranks)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
