"""Spelling variants against all pairs of words compared one by one."""

import random
import re
from collections import Counter

from tests.llm.rows import documents

from mapweave.llm.spelling import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, letters=7, count=2, ratio=10):
    words = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if len(w) >= letters)
    words = {w: n for w, n in words.items() if n >= count}
    forms, found = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * n else None
        found[w] = len(others)
    rows = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, found[w], words.get(forms[w])))
    return rows


def variants(spark, texts, **options):
    rows = [tuple(row) for row in spelling_variants(documents(spark, list(enumerate(texts))), **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_all_pairs(spark):
    draw = random.Random(4)
    bases = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(60)]
    texts = []
    for _ in range(300):
        word = draw.choice(bases[:20] if draw.random() < 0.8 else bases)
        if draw.random() < 0.3:
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "bb", "É", "ÿ"]) + word[at + draw.randrange(2):]
        texts.append(" ".join([word.upper() if word.isascii() else word] * draw.choice([1, 2, 30])))
    assert variants(spark, texts) == expected(texts)


def test_chains_of_forms_end_at_the_root(spark):
    # Invented words, each a hundred times as frequent as the one before it.
    texts = [" ".join([word] * times) for word, times in [("harbours", 2), ("harbourz", 20), ("harbouzz", 200), ("harbozzz", 2000), ("harbzzzz", 20000)]]
    assert variants(spark, texts) == expected(texts)
    assert {row[2] for row in variants(spark, texts)} == {"harbzzzz"}


def test_odd_texts(spark):
    texts = [None, "", "short words", "x" * 5000 + " " + "x" * 5001, "x" * 5000 + " " + "x" * 5001, "één-letters× letters×", "éénletters éénletters"]
    assert variants(spark, texts) == expected(texts)


def test_no_words(spark):
    assert variants(spark, []) == set()
    assert variants(spark, ["a b c"]) == set()


def test_short_words_when_asked_for(spark):
    texts = ["a b ab abc ba ca cab " * 3, "a " * 50]
    assert variants(spark, texts, least_letters=1) == expected(texts, letters=1)
