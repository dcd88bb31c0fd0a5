"""Groups of spelling variants: words that differ by one letter, led by the most frequent form.

One edit changes the letter counts of a word by a squared distance of at most two, and its length by one
at most. So blocks of words of neighbouring lengths are compared by the Gram matrix of their letter
counts, and only pairs within that distance are checked letter by letter. To keep blocks small however
many words there are, each word is cut into four parts: an edit lies within one of them, so two near words
meet in the block of the other three.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapweave.llm.common import stored, text_slices

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 4
TILE = 512
"""Words compared by one matrix product, about."""

FLUSH = 500_000
"""Distinct words counted before a task passes its counts on."""

KEY = ("shorter", "part", "block")


def word_counts(texts: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``(word, n)`` of all words in the ``text`` column; A-Z are lower-cased, other letters are not."""
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in text_slices(batches, "text"):
            counts.update(word.findall(" ".join(text for text in batch.column("text").to_pylist() if text).encode().lower().decode()))
            if len(counts) >= FLUSH:
                yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                counts = Counter()
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return (texts.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def cuts(length: int) -> list[int]:
    """Where the parts of words of a length begin and end."""
    return [length * part // PARTS for part in range(PARTS + 1)]


def block_rows(words: DataFrame) -> DataFrame:
    """``(shorter, part, block, word, n)``: each word in all blocks in which it can meet a near word.

    ``shorter`` is the length of a block's shorter words; the others have one letter more. ``block`` is a
    hash of all letters but those of the part left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shorter, parts, blocks = [], [], []
            for word in batch.column("word").to_pylist():
                for length in (len(word), len(word) - 1):
                    more, edges = len(word) - length, cuts(length)
                    for part in range(PARTS):
                        blocks.append(xxhash.xxh3_64_intdigest(f"{word[:edges[part]]} {word[edges[part + 1] + more:]}") - 2**63)
                    shorter.append(length)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), 2 * PARTS))
            yield pa.record_batch(
                [pa.array(np.repeat(np.array(shorter, np.int32), PARTS)), pa.array(np.tile(np.arange(PARTS, dtype=np.int32), len(shorter))),
                 pa.array(blocks, pa.int64()), batch.column("word").take(rows), batch.column("n").take(rows)],
                ["shorter", "part", "block", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "shorter int, part int, block long, word string, n long")


def letter_codes(words: list[str]) -> np.ndarray:
    """One row of code points for each word, with zeros behind it."""
    width = max(map(len, words))
    return np.frombuffer("".join(word.ljust(width, "\0") for word in words).encode("utf-32-le"), np.uint32).reshape(-1, width)


def near_pairs(words: list[str], blocks: np.ndarray, parts: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that one edit makes equal and that share a block.

    Rows are in the order of their blocks. A pair that shares several blocks is found in the first only.
    """
    ahead, back = letter_codes(words), letter_codes([word[::-1] for word in words])
    size = (ahead > 0).sum(axis=1)
    letters = np.flatnonzero(np.bincount(ahead.ravel()))[0 if ahead.all() else 1:]
    column = np.zeros(int(letters[-1]) + 1, np.int64)
    column[letters] = np.arange(1, len(letters) + 1)
    cells = column[ahead] + np.arange(len(words))[:, None] * (len(letters) + 1)
    counts = np.bincount(cells.ravel(), minlength=len(words) * (len(letters) + 1)).reshape(len(words), -1)[:, 1:].astype(np.float32)
    squares, found = (counts * counts).sum(axis=1), []
    for start in range(0, len(words), TILE):
        own = slice(start, start + TILE)
        rest = slice(start, int(np.searchsorted(blocks, blocks[own][-1], "right")))
        apart = squares[own, None] + squares[None, rest] - 2 * counts[own] @ counts[rest].T
        one, other = np.nonzero((apart <= 2) & (blocks[own, None] == blocks[None, rest]))
        found.append((start + one[other > one], start + other[other > one]))
    one, other = (np.concatenate(side) for side in zip(*found))
    less = np.minimum(size[one], size[other])
    before, behind = ((codes[one] != codes[other]).argmax(axis=1) for codes in (ahead, back))
    one_edit = np.where(size[one] == size[other], before + behind == less - 1, before + behind >= less)
    first = np.searchsorted(cuts(shorter)[1:], less - np.minimum(behind, less))
    near = one_edit & (less == shorter) & (first == parts[one])
    return one[near], other[near]


def best_forms(words: list[str], n: np.ndarray, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """``(word, near, form_n, form)``: for each word of the pairs, how many near words it has and the most frequent one."""
    word, near = np.concatenate([one, other]), np.concatenate([other, one])
    used, places = np.unique(near, return_inverse=True)
    spelt = np.argsort(np.argsort(np.array([words[i] for i in used], object), kind="stable"), kind="stable")[places]
    order = np.lexsort((spelt, -n[near], word))
    found, first, counts = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order][first]
    return pa.record_batch([pa.array([words[i] for i in found], pa.string()), pa.array(counts, pa.int64()), pa.array(n[best]),
                            pa.array([words[i] for i in best], pa.string())], ["word", "near", "form_n", "form"])


def near_words(rows: DataFrame) -> DataFrame:
    """``(word, near, form_n, form)`` of each block: a word's near words counted, and the most frequent of them."""
    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Compare whole blocks, lengths apart; words alone in their block are left out first."""
        keys = [table[name].to_numpy() for name in KEY]
        new = np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys])) + 1
        sizes = np.diff(np.concatenate([[0], new, [len(keys[0])]]))
        number = np.repeat(np.arange(len(sizes)), sizes)
        shared = np.repeat(sizes > 1, sizes)
        table, number, (shorter, parts, _) = table.filter(pa.array(shared)), number[shared], [key[shared] for key in keys]
        for length in np.unique(shorter).tolist():
            start, end = np.searchsorted(shorter, [length, length + 1]).tolist()
            words, n = table["word"].slice(start, end - start).to_pylist(), table["n"].slice(start, end - start).to_numpy()
            pairs = near_pairs(words, number[start:end], parts[start:end], length)
            if len(pairs[0]):
                yield best_forms(words, n, *pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last block so far, which may go on in the next batch
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            last = np.logical_and.reduce([key == key[-1] for key in (table[name].to_numpy() for name in KEY)]).argmax()
            yield from compared(table.slice(0, last))
            held = table.slice(last)
        if held:
            yield from compared(held)

    return (rows.repartition("block").sortWithinPartitions(*KEY)
            .mapInArrow(run, "word string, near long, form_n long, form string"))


def followed(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word's chain of forms ends. Each round doubles the steps taken."""
    chains = stored(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        further = chains.select(F.col("word").alias("of"), F.col("root").alias("next"))
        joined = chains.join(further, F.col("root") == F.col("of"), "left")
        chains = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-forms")
        if not chains.where("moved").take(1):
            return chains.select("word", "root")
        chains = chains.drop("moved")


def spelling_variants(documents: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words of the ``text`` column with the form that each is a variant of: ``(word, form, root, n, n_near, form_n)``.

    A word is a run of at least ``least_letters`` Latin letters that occurs at least ``least_count`` times
    (``n``); A-Z are lower-cased. Two words are near if one inserted, deleted or replaced letter makes them
    equal, and ``n_near`` counts a word's near words. Its ``form`` is the most frequent one (of equally
    frequent ones the first in code-point order) if that occurs ``ratio`` times as often as the word. ``root``
    is where the forms of forms lead to, or the word itself. Null and empty texts have no words.
    """
    words = stored(word_counts(documents, least_letters, least_count), "word-counts")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = (near_words(block_rows(words)).groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select(F.col("word").alias("of"), "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))
    leads = F.col("form_n") >= ratio * F.col("n")
    judged = stored(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("form_n")).alias("form_n")), "near-words")
    roots = followed(judged.where(F.col("form").isNotNull())).withColumnRenamed("word", "of")
    return judged.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
