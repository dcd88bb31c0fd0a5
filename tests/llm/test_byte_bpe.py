"""Ids against the tiktoken library, and texts against their decoded ids."""

import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mapweave.llm.byte_bpe import decode, encode, encoder, read_ranks
from tests.llm.rows import documents, sentence

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})

pieces = st.sampled_from(["'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "ab", "I", "é", "你", "१", "½", "12",
                          "-", "...", "\U0001f600", "<|endoftext|>", "́", "'S", "ve"])
texts = st.lists(pieces | st.text(max_size=6), max_size=30).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_ids_match_the_library(batch):
    own = encoder(RANKS)
    found = own.encode(batch)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [LIBRARY.encode_ordinary(text) for text in batch]
    assert [own.decode(ids, own.offsets(ids)).decode() for ids in found] == batch


def test_documents_are_encoded_and_decoded(spark):
    rows = [(1, sentence(1, 500)), (2, None), (3, ""), (None, "no id"), (4, "x" * 50_000 + " " * 50_000), (5, "twice"), (5, "twice")]
    found = decode(encode(documents(spark, rows), RANKS), RANKS).collect()
    assert [(row["doc_id"], bytes(row["decoded"]).decode()) for row in found] == [(i, text or "") for i, text in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in found] == [LIBRARY.encode_ordinary(text or "") for _, text in rows]
    assert encode(documents(spark, {}), RANKS).collect() == []
