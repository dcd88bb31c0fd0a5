"""Links between embeddings against all pairs compared one by one."""

import numpy as np
import pytest

from mapweave.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, cosine=0.9):
    """``vec_id -> (n_links, component_id, kept)`` from all pairs of sound vectors."""
    sound = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    units = np.array([v / np.linalg.norm(v) for _, v in sound])
    near = units @ units.T >= cosine
    label = {i: i for i, _ in rows}
    ids = [i for i, _ in sound]
    for _ in ids:
        for i, own in zip(ids, near):
            label[i] = min(label[ids[j]] for j in np.flatnonzero(own))
    links = {i: int(own.sum()) - 1 for i, own in zip(ids, near)}
    return {i: (links.get(i, 0), label[i], label[i] == i) for i, _ in rows}


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    return {row["vec_id"]: tuple(row)[1:] for row in linked_vectors(table, **options).collect()}


@pytest.mark.parametrize("spread", [0.02, 0.2])
def test_equals_all_pairs(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 6))
    rows = [(int(i), (centres[draw.integers(12)] * draw.uniform(0.1, 9) + draw.normal(size=6) * spread).astype(np.float32).tolist())
            for i in draw.permutation(300)]
    # Copies of one vector, and the same direction at another length.
    rows += [(1000 + i, rows[0][1]) for i in range(40)] + [(2000, [2 * x for x in rows[0][1]])]
    assert found(spark, rows, tile=8) == expected(rows)


def test_vectors_without_a_direction_stay_alone(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, []), (9, [1.0, 0.0, 0.0])]
    assert found(spark, rows) == {1: (1, 1, True), 2: (1, 1, False), **{i: (0, i, True) for i in range(3, 10)}}


def test_repeated_rows_are_one_vector(spark):
    rows = [(1, [1.0, 0.0])] * 2 + [(2, [1.0, 0.0])]
    assert found(spark, rows) == {1: (1, 1, True), 2: (1, 1, False)}
    assert linked_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)).count() == 3


def test_no_vectors(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_at_the_limit_are_exact(spark):
    angle = np.arccos(0.9)
    rows = [(1, [1.0, 0.0]), (2, [float(np.cos(angle - 1e-6)), float(np.sin(angle - 1e-6))]),
            (3, [float(np.cos(angle + 1e-6)), -float(np.sin(angle + 1e-6))])]
    assert found(spark, rows) == expected([(i, np.float32(v).astype(float).tolist()) for i, v in rows])
