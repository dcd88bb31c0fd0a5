"""Language identification with a small bidirectional recurrent network over bytes.

Texts are cut into windows of bytes. A gated recurrent unit reads each window from either end, every
byte gets a probability for each language, and a document's are the means over its bytes. The network
is trained in numpy by backpropagation through time on a bounded sample, and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import sampled, text_slices
from mapweave.sources.tables import read_table

WINDOW = 32
HIDDEN = 8
LANES = 8192
"""Windows that are read side by side."""

UNKNOWN = "und"


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in windows (one column each), each window's text and its filled length."""
    parts = [text.encode() for text in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(parts)), counts)
    padded = b"".join(part.ljust(-(-len(part) // WINDOW) * WINDOW, b"\0") for part in parts)
    place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    filled = np.minimum(sizes[owner] - place * WINDOW, WINDOW)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T, owner, filled


class ByteNetwork:
    """Weights of the two recurrent units and of the output layer, and their training."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        self.weights = {"output": draw(len(languages), 2 * HIDDEN), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("forward", "backward"):
            self.weights |= {f"{way} input": draw(3 * HIDDEN, 256), f"{way} state": draw(3 * HIDDEN, HIDDEN)}

    def _read(self, data: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each byte, ``(WINDOW, HIDDEN, windows)``; ``trace`` gets what training needs."""
        given, kept = self.weights[f"{way} input"], self.weights[f"{way} state"]
        states = np.empty((WINDOW, HIDDEN, data.shape[1]), np.float32)
        state = np.zeros(states.shape[1:], np.float32)
        for step in range(WINDOW) if way == "forward" else reversed(range(WINDOW)):
            read, recalled = given.take(data[step], axis=1), kept @ state
            gates = read[:2 * HIDDEN]
            gates += recalled[:2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            reset, hold = gates[:HIDDEN], gates[HIDDEN:]
            new = read[2 * HIDDEN:]
            new += reset * recalled[2 * HIDDEN:]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((step, state, reset, hold, new, recalled[2 * HIDDEN:]))
            state = np.add(new, hold * (state - new), out=states[step])
        return states

    def probabilities(self, data: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every byte, ``(WINDOW, languages, windows)``, and the states behind them."""
        states = np.concatenate([self._read(data, "forward", traces[0]), self._read(data, "backward", traces[1])], axis=1)
        scores = np.matmul(self.weights["output"], states) + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, states

    def gradients(self, data: np.ndarray, labels: np.ndarray, filled: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all filled bytes, by backpropagation through time."""
        traces: tuple[list, list] = ([], [])
        error, states = self.probabilities(data, traces)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= (np.arange(WINDOW)[:, None] < filled)[:, None] / np.float32(filled.sum())
        found = {"output": np.einsum("tcn,thn->ch", error, states, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
        into = np.matmul(self.weights["output"].T, error)
        for way, trace, part in zip(("forward", "backward"), traces, (into[:, :HIDDEN], into[:, HIDDEN:])):
            kept = self.weights[f"{way} state"]
            on_state, on_input = np.zeros_like(kept), np.zeros((WINDOW, 3 * HIDDEN, data.shape[1]), np.float32)
            later = np.zeros(part.shape[1:], np.float32)
            for step, before, reset, hold, new, recalled in reversed(trace):
                later = later + part[step]
                by_new = later * (1 - hold) * (1 - new * new)
                by_hold = later * (before - new) * hold * (1 - hold)
                by_reset = by_new * recalled * reset * (1 - reset)
                on_input[step] = np.concatenate([by_reset, by_hold, by_new])
                through = np.concatenate([by_reset, by_hold, by_new * reset])
                on_state += through @ before.T
                later = later * hold + kept.T @ through
            flat = on_input.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
            found |= {f"{way} state": on_state,
                      f"{way} input": np.stack([np.bincount(data.ravel(), row, 256) for row in flat])}
        return found

    def train(self, data: np.ndarray, labels: np.ndarray, filled: np.ndarray, steps: int, batch: int = 256,
              rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches with as many windows of every language."""
        rng = np.random.default_rng(seed)
        own = [np.flatnonzero(labels == label) for label in range(len(self.languages))]
        means = {name: np.zeros_like(weight) for name, weight in self.weights.items()}
        squares = {name: np.zeros_like(weight) for name, weight in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(part, batch // len(own) + 1) for part in own])
            for name, slope in self.gradients(data[:, chosen], labels[chosen], filled[chosen]).items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.01 * (slope * slope - squares[name])
                change = means[name] / (1 - 0.9**step) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities over the bytes of each text; zeros for an empty one."""
        data, owner, filled = windows(texts)
        total = np.zeros((len(self.languages), len(owner)), np.float64)
        for first in range(0, len(owner), LANES):
            part = slice(first, first + LANES)
            found, _ = self.probabilities(np.ascontiguousarray(data[:, part]))
            if (filled[part] < WINDOW).any():
                found *= (np.arange(WINDOW)[:, None] < filled[part])[:, None]
            total[:, part] = found.sum(axis=0)
        bytes_held = np.maximum(np.bincount(owner, filled, len(texts)), 1)
        return np.stack([np.bincount(owner, row, len(texts)) / bytes_held for row in total], axis=1)


def trained_network(labelled: DataFrame, documents: int = 2000, steps: int = 400) -> ByteNetwork | None:
    """A network trained on ``(doc_id, text, lang)`` rows, or none if no row has a text and a language.

    About ``documents`` rows are taken, by a hash of their id, and of each text at most 64 windows,
    spread over all of it; these bounds keep training on the driver small.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    rows = sampled(usable, documents).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row["doc_id"] or 0, row["lang"], row["text"]))
    languages = sorted({row["lang"] for row in rows})
    data, owner, filled = windows([row["text"] for row in rows])
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    some = place % -(-np.bincount(owner)[owner] // 64) == 0
    labels = np.array([languages.index(row["lang"]) for row in rows])[owner]
    network = ByteNetwork(languages)
    network.train(data[:, some], labels[some], filled[some], steps)
    return network


def identified(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the mean probability of that language.

    Only ``text`` is read. Null texts, those without a letter, and all texts if there is no network are
    ``und`` with score 0. All columns are kept, but for those of the two new names.
    """
    kept = documents.drop("lang_pred", "score")
    place, names = kept.columns.index("text"), [*kept.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [text or "" for text in batch.column(place).to_pylist()]
            found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            readable = [i for i, text in enumerate(texts) if network and any(map(str.isalpha, text))]
            if readable:
                shares = network.document_probabilities([texts[i] for i in readable])
                for i, share in zip(readable, shares):
                    found[i], scores[i] = network.languages[int(share.argmax())], min(1.0, float(share.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=names)

    schema = kept.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return kept.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from training: a quarter of all, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out ones."""
    documents = read_table(spark, base, "documents")
    network = trained_network(documents.where(~held_out()))
    return (identified(documents.select("doc_id", "text"), network)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
