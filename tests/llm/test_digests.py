"""Similarity digests of equal, edited and unrelated texts."""

import numpy as np
from pyspark.sql import functions as F

from mapweave.llm.digests import WINDOW, equal_pairs, level_ranks, likeness, with_fingerprints
from tests.llm.rows import documents, sentence


def test_equal_pairs_match_a_plain_count():
    data = np.frombuffer(sentence(3, 40).encode(), np.uint8)
    plain = [sum(c * (c - 1) // 2 for c in np.bincount(data[i:i + WINDOW])) for i in range(len(data) - WINDOW + 1)]
    assert equal_pairs(data).tolist() == plain


def test_likeness_follows_the_shared_text(spark):
    rows = []
    for i in range(40):
        text = sentence(i, 30 + 40 * i)
        rows.append((i, text, text[:len(text) // 2] + sentence(500 + i, 400)[:len(text) // 2], sentence(900 + i, 300)))
    table = spark.createDataFrame(rows, "doc_id long, text string, half string, other string")
    ranks = level_ranks(table)
    made = with_fingerprints(table, {"text": "own", "half": "edited", "other": "unrelated"}, ranks)
    found = made.select(likeness("own", "edited").alias("edited"), likeness("own", "unrelated").alias("unrelated"),
                        likeness("own", "own").alias("same")).toPandas()
    assert (found["same"] == 1).all()
    assert (found["edited"] > found["unrelated"]).mean() >= 0.95
    assert found["edited"].mean() > 0.2 and found["unrelated"].mean() < 0.1


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "=" * 100_000), (6, "=" * 100_000), (None, sentence(1, 90)), (7, sentence(1, 90))]
    docs = documents(spark, texts).withColumn("digest", F.lit("clash"))
    made = with_fingerprints(docs, {"text": "digest"}, level_ranks(docs)).collect()
    digests = [row["digest"] for row in made]
    assert digests[0] == digests[1] == "" and digests[2] == digests[3] != "" and digests[4] == digests[5] != ""
    assert digests[6] == digests[7] and made[0]["source"] == "web"
    none = documents(spark, {})
    assert with_fingerprints(none, {"text": "digest"}, level_ranks(none)).collect() == []
