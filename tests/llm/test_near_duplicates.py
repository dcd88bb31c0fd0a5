"""Near duplicates against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from mapweave.llm.near_duplicates import near_duplicates, shingle_sets, signatures
from tests.llm.rows import documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, words):
    own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


def plain_groups(texts, words, percent):
    sets = {i: shingles(text, words) for i, text in texts.items()}
    label = {i: i for i in texts}
    ids = [i for i in sorted(texts) if sets[i]]
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= (label[a], label[b]) != (least, least)
            label[a] = label[b] = least
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def edited_copies():
    draw = random.Random(2)
    texts = {}
    for family in range(30):
        base = sentence(family, draw.choice([3, 12, 60, 300])).split()
        for copy in range(draw.randrange(1, 7)):
            own = list(base)
            for _ in range(draw.randrange(0, 1 + len(own) // 25)):
                own[draw.randrange(len(own))] = f"edit{draw.randrange(9)}"
            texts[family * 10 + copy] = draw.choice([" ", "\n"]).join(own).title()
    return texts | {900: None, 901: "", 902: " \n", 903: "Amber", 904: "amber\n", 905: "amber brook", 906: "É x", 907: "é x"}


@pytest.mark.parametrize("words,percent,block", [(3, 85, 3_000_000), (5, 80, 3_000_000), (3, 85, 300)])
def test_matches_all_pairs(spark, words, percent, block):
    texts = edited_copies()
    rows = near_duplicates(documents(spark, texts), words, percent, block).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"], row["kept"]) for row in rows} == plain_groups(texts, words, percent)


def test_signatures_agree_as_often_as_sets_overlap():
    one, other = sentence(1, 900), sentence(1, 900).rsplit(" ", 200)[0]
    sets = shingle_sets([one, other], 3)
    overlap = len(set(sets[0].tolist()) & set(sets[1].tolist())) / len(set(sets[0].tolist()) | set(sets[1].tolist()))
    rows = signatures(sets)
    assert abs((rows[0] == rows[1]).mean() - overlap) < 0.1


def test_odd_rows(spark):
    long = sentence(5, 40000)
    pairs = [(7, long), (7, long), (None, long), (9, long), (8, None)]
    docs = documents(spark, pairs).withColumn("label", F.lit("clash")).withColumn("set_key", F.lit("clash"))
    rows = near_duplicates(docs).collect()
    assert sorted((str(row["doc_id"]), row["component_id"], row["kept"]) for row in rows) == [
        ("7", 7, True), ("7", 7, True), ("8", 8, True), ("9", 7, False), ("None", None, True)]
    assert near_duplicates(documents(spark, {})).collect() == []
