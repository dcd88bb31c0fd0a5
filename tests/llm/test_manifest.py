"""The manifest against one built in plain Python."""

import hashlib
from itertools import groupby

import pytest

from mapweave.llm import manifest
from mapweave.llm.manifest import record_digest, verified_records

SCHEMA = "doc_id long, source string, leaf string, found string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(digests: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root of a list of digests, and for each of them the digests beside its way up."""
    beside, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            beside[i].append((digests[run:place], digests[place + 1:run + 3]))
            at[i] = place // 3
        digests = [digest(*digests[i:i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], beside


def expected(rows):
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` of every row."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2], r[3]))
    trees = [(own, *climbed([r[2] for r in own])) for own in (list(own) for _, own in groupby(rows, key=lambda r: r[1]))]
    root, above = climbed([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, beside), tail in zip(trees, above):
        for row, steps in zip(own, beside):
            folded = row[3]
            for before, after in steps + tail:
                folded = digest(*before, folded, *after)
            proof = digest(*(part for before, after in steps + tail for part in before + after))
            found.append((row[0], row[2], subroot, root, proof, folded, folded == root))
    return found


def records(sizes: dict) -> list[tuple]:
    return [(i, source, digest(f"{source}{i}"), digest(f"{source}{i}" + "x" * (i % 3 == 1)))
            for source, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("sizes", [
    {"web": 1000, "books": 10, None: 1, "é": 3, "Z": 4},
    {f"site{i}": 1 + (i == 5) for i in range(750)},
    {"web": 10},
    {"web": 1},
    {"a": 1, "b": 1},
])
def test_equals_plain_trees(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "BLOCK", 9)
    rows = records(sizes)
    found = [tuple(row) for row in verified_records(spark.createDataFrame(rows[::-1], SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "web", digest("a"), digest("a"))] * 3 + [(None, "web", digest("b"), digest("c")), (None, None, digest("b"), digest("b"))]
    found = [tuple(row) for row in verified_records(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_no_records(spark):
    assert verified_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_record_digest_counts_bytes_and_marks_nulls(spark):
    row = spark.createDataFrame([(7, "é:", None, "")], "a long, b string, c string, d string").select(
        record_digest("a", "b", "c", "d")).first()
    assert row[0] == digest("1:7", "3:é:", "-", "0:")
