"""Small tables that the tests build."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"

# Invented words; no text here is a real document.
WORDS = ("amber brook cedar delta ember frost grove harbor inlet jetty kettle lantern meadow nettle orchard "
         "pebble quarry river saddle timber umber valley willow yarrow zephyr").split()


def sentence(seed: int, words: int) -> str:
    """Random words, the same ones for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


def documents(spark, texts: dict | list):
    """A documents table; ``texts`` is a list of ``(doc_id, text)`` pairs or a dict."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in pairs], DOCUMENTS)
