"""Repeated lines against a plain count over all documents."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mapweave.llm.repeated_lines import drop_repeated_lines
from tests.llm.rows import documents, sentence

BLANKS = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plainly_dropped(texts, min_chars, min_documents):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
                or max(holders[key(line)]) == doc_id]
        found[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_matches_a_plain_count(spark, batches):
    draw = random.Random(batches)
    shared = [sentence(i, 6) for i in range(12)] + ["short", "", "É" * 40, "é" * 40, "K" * 39 + "K"]
    texts = {i * 7: "\n".join(draw.choice([str.upper, str, lambda x: f" {x}\t\r"])(draw.choice(shared)) for _ in range(draw.randrange(1, 9)))
             for i in range(120)} | {5000: None, 5001: "", 5002: shared[0]}
    rows = drop_repeated_lines(documents(spark, texts), 40, 5, batches).collect()
    assert {row["doc_id"]: (row["n_lines"], row["n_dropped"], row["text"] or "") for row in rows} == plainly_dropped(texts, 40, 5)


def test_odd_rows_and_columns(spark):
    line = sentence(1, 8)
    pairs = [(None, line), *((i, line) for i in range(5)), (4, line)]
    docs = documents(spark, pairs).withColumn("n_dropped", F.lit("clash")).withColumn("gone_keys", F.lit("clash")).withColumn("key", F.lit(1))
    rows = drop_repeated_lines(docs).collect()
    assert len(rows) == 7
    assert sorted((row["doc_id"], row["text"]) for row in rows if row["doc_id"] is not None) == [
        *((i, "") for i in range(4)), (4, line), (4, line)]
    assert [row["text"] for row in rows if row["doc_id"] is None] == [line]
    assert drop_repeated_lines(documents(spark, {})).collect() == []
