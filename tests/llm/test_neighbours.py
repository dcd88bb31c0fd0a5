"""Each document beside the next one, against a plain sort."""

import random

import pytest

from mapweave.llm.neighbours import with_following


def expected(rows):
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    return sorted([(*row, after[1]) for row, after in zip(rows, rows[1:] + rows[:1])], key=repr)


@pytest.mark.parametrize("rows", [
    [(i, f"text {i} " * (i % 7)) for i in random.Random(1).sample(range(-50, 1000), 300)],
    [(1, "a"), (1, "a"), (2, "b")],
    [(None, "x"), (None, "y")],
    [(5, None)],
    [(i // 3, "same") for i in range(30)] + [(None, ""), (-2**63, "least")],
    [],
])
@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_equals_a_sorted_list(spark, rows, block_bytes):
    found = with_following(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)
