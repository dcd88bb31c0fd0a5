"""Packed pieces against the tokenizer's own ids, and the tree against a plain search."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mapweave.llm.packing import first_fit_decreasing, packed
from tests.llm.rows import documents, sentence


def plain_first_fit(lengths, capacity):
    room, found = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((s for s, left in enumerate(room) if left >= lengths[i]), len(room))
        room += [capacity] * (at == len(room))
        found[i] = (at, capacity - room[at])
        room[at] -= lengths[i]
    return [found[i] for i in range(len(lengths))]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_tree_finds_the_first_sequence_with_room(lengths):
    sequence, offset = first_fit_decreasing(np.array(lengths), 20)
    assert list(zip(sequence.tolist(), offset.tolist())) == plain_first_fit(lengths, 20)


def test_pieces_hold_every_token_once(spark):
    texts = {i: sentence(i, 20 + 13 * i) for i in range(60)} | {100: None, 101: "", 102: sentence(1, 5000), 103: "é\U0001f600 <|endoftext|>"}
    rows = packed(documents(spark, texts), 512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        place = 0
        for row in sorted((row for row in rows if row["doc_id"] == doc_id), key=lambda row: row["start"]):
            assert (row["start"], row["doc_tokens"]) == (place, len(ids))
            assert row["ids_crc32"] == zlib.crc32(ids[place:place + row["length"]].tobytes())
            place += row["length"]
        assert place == len(ids)
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)]).tolist()
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= 1.1 * sum(row["length"] for row in rows) / 512 + 1


def test_repeated_and_missing_rows(spark):
    assert packed(documents(spark, {})).collect() == []
    rows = packed(documents(spark, [(1, "amber"), (1, "amber"), (None, "brook")])).collect()
    assert len(rows) == 3 and len({(row["sequence_id"], row["offset"]) for row in rows}) == 3
