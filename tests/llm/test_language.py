"""The recurrent network: gradients against differences, and accuracy on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from mapweave.llm.language import ByteNetwork, identified, trained_network, windows
from tests.llm.rows import documents

# Invented languages: syllables of different letters.
SYLLABLES = {"aa": "ka ro mi tu sen".split(), "bb": "schu wer ten gau ich".split(), "cc": "ção lhã nho que é".split()}


def invented(lang, seed, words):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_gradients_match_differences():
    network = ByteNetwork(["aa", "bb"], seed=3)
    network.weights = {name: weight.astype(np.float64) for name, weight in network.weights.items()}
    data, owner, filled = windows(["karomi tusen", "schuwerten gau ich wer und mehr als ein Fenster"])
    labels = owner % 2

    def loss():
        shares, _ = network.probabilities(data)
        held = np.arange(len(data))[:, None] < filled
        return -(np.log(shares[:, labels, np.arange(len(labels))]) * held).sum() / filled.sum()

    slopes = network.gradients(data, labels, filled)
    for name, weight in network.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        kept, step = weight[place], 1e-2
        weight[place] = kept + step
        above = loss()
        weight[place] = kept - step
        below = loss()
        weight[place] = kept
        assert np.isclose((above - below) / (2 * step), slopes[name][place], rtol=0.03, atol=1e-5), name


def test_held_out_texts_are_recognised(spark):
    rows = [(i, invented(lang, i, 40), lang) for i in range(60) for lang in SYLLABLES]
    network = trained_network(spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None), (None, "karo", "aa")],
                                                    "doc_id long, text string, lang string"), steps=150)
    held = [(i, invented(lang, 1000 + i, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = identified(spark.createDataFrame(held, "doc_id long, text string, lang string"), network).collect()
    assert sum(row["lang_pred"] == row["lang"] for row in found) >= 0.95 * len(held)
    assert all(0 <= row["score"] <= 1 for row in found)


def test_odd_texts_are_unknown(spark):
    texts = [(1, None), (2, ""), (3, "123 !?"), (None, "karo"), (4, "karo mi " * 50000), (4, "karo mi " * 50000)]
    docs = documents(spark, texts).withColumn("score", F.lit("clash"))
    found = identified(docs, ByteNetwork(["aa"])).collect()
    assert [(row["lang_pred"], row["score"] > 0) for row in found] == [("und", False)] * 3 + [("aa", True)] * 3
    assert {row["lang_pred"] for row in identified(docs, None).collect()} == {"und"}
    assert trained_network(documents(spark, {})) is None
    assert identified(documents(spark, {}), None).collect() == []
