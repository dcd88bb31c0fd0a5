"""Rule counts against a plain count, and the forest against planted outliers."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapweave.llm.quality import (COUNTS, IsolationForest, calibrated_threshold, document_counts, judged_documents,
                                  rule_counts)
from tests.llm.rows import documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, own in enumerate(threes) if threes.count(own) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated)]


def test_counts_match_a_plain_count():
    draw = random.Random(4)
    texts = ["", " ", "\n\n", "a", "a a a a a", "x y z", "été 你好 #1 | <b>", "a\r\nb\r\na\r\n", "\x1ca b\x85c"]
    texts += ["".join(draw.choice("ab \n#é\t") for _ in range(draw.randrange(60))) for _ in range(200)]
    assert rule_counts(texts)[:, :5].tolist() == [plain_counts(text) for text in texts]


def test_forest_gives_outliers_short_paths():
    rows = np.random.default_rng(0).normal(0.05, 0.01, (500, 2))
    lengths = IsolationForest(rows).path_length(np.vstack([rows, [[0.6, 0.05]]]))
    assert lengths[-1] < np.quantile(lengths[:-1], 0.02)


def test_forest_parts_rows_that_differ_in_a_constant_statistic():
    rows = np.random.default_rng(0).normal(0.05, 0.01, (500, 2)) * [1, 0]
    lengths = IsolationForest(rows).path_length(np.vstack([rows, [[0.05, 0.1]]]))
    assert lengths[-1] < np.quantile(lengths[:-1], 0.02)


def test_threshold_loses_few_good_rows():
    lengths, good = np.array([1.0, 2.0, 3.0, 4.0, 5.0]), np.array([False, False, True, True, True])
    assert 2 <= calibrated_threshold(lengths, good, 0.0) < 3
    assert calibrated_threshold(lengths, np.ones(5, bool), 0.0) == -np.inf
    assert calibrated_threshold(np.ones(5), good, 0.0) == -np.inf


def test_unusual_documents_are_rejected_and_clean_ones_stay(spark):
    clean = {i: sentence(i, 80) + " end." for i in range(300)}
    junk = {1000 + i: " ".join(f"{w} ##$$%%" for w in sentence(i, 60).split()) for i in range(30)}
    odd = [(None, sentence(7, 80)), (5000, None), (5001, ""), (5002, "short"), (5003, sentence(3, 60)), (5003, sentence(3, 60)),
           (5004, "same old words " * 40)]
    docs = documents(spark, [*clean.items(), *junk.items(), *odd]).withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)] + [(1000 + i, 0) for i in range(0, 30, 2)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    rows = judged_documents(docs, labels).collect()
    kept = {row["doc_id"] for row in rows if row["kept"]}
    assert len(rows) == 337 and len(kept & set(clean)) >= 298
    assert not kept & set(junk)
    assert {row["doc_id"] for row in rows if row["base_failed"]} == {5000, 5001, 5002, 5004}
    assert sum(row["doc_id"] == 5003 for row in rows) == 2


def test_long_words_and_repeated_lines_are_unusual(spark):
    clean = {i: "\n".join(sentence(100 * i + k, 8) for k in range(12)) for i in range(300)}
    # Made up for the test: encoded dumps, and texts that repeat a short line.
    dumps = {1000 + i: "\n".join(sentence(100 * i + k, 40).replace(" ", "") for k in range(60)) for i in range(20)}
    lines = {2000 + i: "\n".join(sentence(100 * i + k, 8) + "\nread more" for k in range(12)) for i in range(20)}
    # Only texts full of symbols are known to be bad.
    junk = {3000 + i: clean[i].replace(" ", " ##$$ ") for i in range(20)}
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in [*clean, *junk]], "doc_id long, quality int")
    rows = judged_documents(documents(spark, clean | dumps | lines | junk), labels).collect()
    assert not any(row["base_failed"] for row in rows)
    kept = {row["doc_id"] for row in rows if row["kept"]}
    assert len(kept & set(clean)) >= 298 and not kept - set(clean)


def test_all_labelled_documents_set_the_threshold(spark):
    """Bad documents are few and, with splits drawn around ten good ones, most are not among those."""
    clean = {i: sentence(i, 80) + " end." for i in range(400)}
    junk = {1000 + i: " ".join(f"{w} ##$$%%" for w in sentence(i, 60).split()) for i in range(3)}
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in [*clean, *junk]], "doc_id long, quality int")
    rows = judged_documents(documents(spark, clean | junk), labels, 10).collect()
    assert not {row["doc_id"] for row in rows if row["kept"]} & set(junk)
    assert sum(row["kept"] for row in rows) == len(clean)


@pytest.mark.parametrize("texts", [{}, {1: sentence(1, 60), 2: None}])
def test_without_labels_only_the_base_rules_decide(spark, texts):
    docs = documents(spark, texts)
    rows = judged_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {row["doc_id"]: row["kept"] for row in rows} == {i: bool(text) for i, text in texts.items()}
    assert document_counts(docs).columns == ["doc_id", *COUNTS]
